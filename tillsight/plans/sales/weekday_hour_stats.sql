WITH lines AS (
    SELECT unnest(['weekday', 'hour']) AS dimension, unnest([isodow(invoice_date), hour(invoice_date)]) AS slot,
           total_price, invoice_no
    FROM retail_transactions
    UNION ALL SELECT 'weekday', range, NULL, NULL FROM range(1, 8)
), slots AS (
    SELECT dimension, slot::INT AS slot, sum(total_price)::DOUBLE AS revenue,
           nullif(count(DISTINCT invoice_no), 0) AS orders
    FROM lines GROUP BY ALL
)
SELECT dimension, slot,
       if(dimension = 'hour', printf('%02d:00', slot), dayname(DATE '2024-01-07' + slot)) AS label, revenue, orders,
       row_number() OVER (alike ORDER BY revenue DESC NULLS LAST, slot) = 1 AND revenue IS NOT NULL AS is_busiest,
       row_number() OVER (alike ORDER BY revenue NULLS LAST, slot) = 1 AND revenue IS NOT NULL AS is_slowest
FROM slots WINDOW alike AS (PARTITION BY dimension)
