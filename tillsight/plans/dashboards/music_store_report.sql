WITH totals AS (
    SELECT dimension, label, coalesce(sum(quantity * unit_price), 0)::DOUBLE AS revenue,
           coalesce(sum(quantity), 0)::BIGINT AS units, count(DISTINCT customer_id) AS customers
    FROM (SELECT unnest(['all', 'country', 'genre', 'city']) AS dimension,
                 unnest(['all', country, genre, city || ' (' || country || ')']) AS label, *
          FROM music_lines
          UNION ALL BY NAME SELECT 'all' AS dimension, 'all' AS label)
    WHERE label IS NOT NULL GROUP BY ALL
)
SELECT *, revenue / nullif(units, 0) AS revenue_per_unit, revenue / nullif(customers, 0) AS revenue_per_customer,
       row_number() OVER (PARTITION BY dimension ORDER BY revenue DESC, label)::INT AS top_rank,
       row_number() OVER (PARTITION BY dimension ORDER BY revenue, label)::INT AS bottom_rank
FROM totals
