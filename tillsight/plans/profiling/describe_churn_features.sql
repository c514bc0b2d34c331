-- uses: churn_features
WITH features AS (
    SELECT COLUMNS(* EXCLUDE (blank, customer_id, country_clean, is_churned))::DOUBLE
    FROM (SELECT 1 AS blank) LEFT JOIN churn_features ON true
)
SELECT measure, count(x) AS value_count, avg(x) AS mean, stddev_samp(x) AS std_dev, min(x) AS min_value,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
       quantile_cont(x, 0.95) AS p95, max(x) AS max_value
FROM features UNPIVOT INCLUDE NULLS (x FOR measure IN (COLUMNS(*))) GROUP BY measure
