WITH frequencies AS (
    SELECT 'stock_code' AS column_name, stock_code AS x, count(*) AS lines FROM retail_transactions GROUP BY x
    UNION ALL SELECT 'country', country, count(*) FROM retail_transactions GROUP BY country
)
SELECT column_name, coalesce(sum(lines), 0)::BIGINT AS value_count, count(x) AS distinct_count,
       first(x ORDER BY lines DESC, x) AS top_value, coalesce(max(lines), 0) AS top_count
FROM (VALUES ('stock_code'), ('country')) AS names(column_name) LEFT JOIN frequencies USING (column_name)
GROUP BY column_name
