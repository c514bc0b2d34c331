-- uses: customer_totals
WITH measured AS (
    SELECT unnest(['quantity', 'unit_price', 'total_price']) AS measure,
           unnest([quantity::DOUBLE, unit_price, total_price]) AS x
    FROM (SELECT 1) LEFT JOIN retail_transactions ON true
    UNION ALL
    SELECT unnest(['num_orders', 'total_revenue', 'avg_order_value', 'customer_lifespan_days']),
           unnest([orders::DOUBLE, revenue, line_mean, lifespan])
    FROM (SELECT 1) LEFT JOIN customer_totals ON true
)
SELECT measure, count(x) AS value_count, avg(x) AS mean, stddev_samp(x) AS std_dev, min(x) AS min_value,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
       quantile_cont(x, 0.95) AS p95, max(x) AS max_value
FROM measured GROUP BY measure
