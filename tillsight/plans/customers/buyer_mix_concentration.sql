-- uses: customer_totals
WITH members AS (
    SELECT if(orders = 1, 'one_time', 'repeat') AS buyer_group, revenue AS spent FROM customer_totals
    UNION ALL SELECT 'loyal', revenue FROM customer_totals WHERE orders >= 5
    UNION ALL SELECT 'top_fifth', revenue FROM customer_totals
    QUALIFY row_number() OVER (ORDER BY revenue DESC, customer_id) <= count(*) OVER () // 5
)
SELECT buyer_group, count(spent) AS customers,
       100 * count(spent) / nullif((SELECT count(*) FROM customer_totals), 0) AS customer_pct,
       coalesce(sum(spent), 0)::DOUBLE AS revenue,
       100 * coalesce(sum(spent), 0) / nullif((SELECT sum(revenue) FROM customer_totals), 0) AS revenue_pct
FROM (VALUES ('one_time'), ('repeat'), ('loyal'), ('top_fifth')) AS names(buyer_group)
LEFT JOIN members USING (buyer_group) GROUP BY buyer_group
