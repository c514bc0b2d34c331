-- uses: churn_features
-- One row per customer and compared feature; without customers, one blank row per feature.
SELECT is_churned,
       unnest(['recency_days', 'frequency', 'monetary', 'avg_order_value', 'customer_age_days', 'unique_products'])
           AS feature,
       unnest([recency_days, frequency, monetary, avg_order_value, customer_age_days, unique_products]) AS x
FROM (SELECT 1) LEFT JOIN churn_features ON true
