-- uses: garden_sales_compared
SELECT row_number() OVER (ORDER BY sum(now - earlier) DESC, country)::INT AS rank_no, country,
       sum(now)::DOUBLE AS ytd, sum(earlier)::DOUBLE AS pytd, sum(now - earlier)::DOUBLE AS change,
       100 * change / nullif(pytd, 0) AS change_pct,
       ['Decrease', 'No change', 'Increase'][sign(change)::INT + 2] AS direction
FROM garden_sales_compared WHERE country IS NOT NULL GROUP BY country QUALIFY rank_no <= 10
