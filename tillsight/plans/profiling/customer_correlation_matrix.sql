-- uses: customer_totals
WITH measured AS (
    SELECT customer_id,
           unnest(['num_orders', 'total_revenue', 'avg_order_value', 'customer_lifespan_days']) AS measure,
           unnest([orders::DOUBLE, revenue, line_mean, lifespan]) AS x
    FROM (SELECT 1) LEFT JOIN customer_totals ON true
)
SELECT a.measure AS measure_a, b.measure AS measure_b,
       if(min(a.x) < max(a.x) AND min(b.x) < max(b.x), corr(a.x, b.x), NULL) AS correlation
FROM measured AS a JOIN measured AS b ON a.customer_id IS NOT DISTINCT FROM b.customer_id GROUP BY ALL
