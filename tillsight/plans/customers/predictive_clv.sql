-- uses: customer_totals
WITH projected AS (
    SELECT customer_id, orders - 1 AS frequency, revenue::DOUBLE / orders AS monetary_value,
           lifespan AS recency_days, days_known AS t_days, if(t_days = 0, 0, frequency / t_days) AS purchase_rate,
           360 * purchase_rate AS predicted_purchases, predicted_purchases * monetary_value AS predicted_revenue,
           predicted_revenue * list_avg([pow(1.01, -m) FOR m IN range(1, 13)]) AS predicted_clv
    FROM customer_totals WHERE orders >= 2
)
SELECT *,
       CASE WHEN predicted_clv >= quantile_cont(predicted_clv, 0.9) OVER () THEN 'High Value'
            WHEN predicted_clv >= quantile_cont(predicted_clv, 0.75) OVER () THEN 'Medium-High Value'
            WHEN predicted_clv >= quantile_cont(predicted_clv, 0.5) OVER () THEN 'Medium Value'
            WHEN predicted_clv >= quantile_cont(predicted_clv, 0.25) OVER () THEN 'Low-Medium Value'
            ELSE 'Low Value' END AS value_segment
FROM projected
