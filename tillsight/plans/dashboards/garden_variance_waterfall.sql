-- uses: garden_sales_compared
WITH drilled AS (
    SELECT unnest(['month', 'country', 'product']) AS drill_level, month,
           unnest(['All', coalesce(country, 'Unknown'), coalesce(country, 'Unknown')]) AS country,
           unnest(['All', 'All', coalesce(product_name, 'Unknown')]) AS product_name, now, earlier
    FROM garden_sales_compared
)
SELECT drill_level, month, country, product_name, sum(now)::DOUBLE AS current_value,
       sum(earlier)::DOUBLE AS prior_value, sum(now - earlier)::DOUBLE AS change,
       (sum(sum(now - earlier)) OVER (PARTITION BY drill_level, country, product_name ORDER BY month))::DOUBLE
           AS running_change
FROM drilled GROUP BY drill_level, month, country, product_name
