-- uses: predictive_clv
WITH measured AS (
    SELECT unnest(['repeat_orders', 'lifespan_days', 't_days', 'monetary_value', 'predicted_clv']) AS measure,
           unnest([frequency, recency_days, t_days, monetary_value, predicted_clv]) AS x
    FROM (SELECT 1) LEFT JOIN predictive_clv ON true
)
SELECT measure, count(x) AS value_count, avg(x) AS mean, stddev_samp(x) AS std_dev, min(x) AS min_value,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
       quantile_cont(x, 0.95) AS p95, max(x) AS max_value
FROM measured GROUP BY measure
