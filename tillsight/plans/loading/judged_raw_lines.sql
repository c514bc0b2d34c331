-- Each raw line with the number of the first cleaning rule it breaks; 6 if it breaks none.
WITH checked AS (
    SELECT *, quantity::DECIMAL(20, 0) * unit_price AS total_price,
           CASE WHEN customer_id IS NULL THEN 1
                WHEN invoice_no LIKE 'C%' THEN 2
                WHEN (quantity > 0 AND unit_price > 0) IS NOT TRUE THEN 3
                WHEN description IS NULL THEN 4 END AS broken
    FROM retail_raw
), fences AS (
    SELECT quantile_cont(total_price::DECIMAL(30, 4), 0.25) AS q1,
           quantile_cont(total_price::DECIMAL(30, 4), 0.75) AS q3,
           q1 - 3 * (q3 - q1) AS low, q3 + 3 * (q3 - q1) AS high
    FROM checked WHERE broken IS NULL
)
SELECT * REPLACE (
    coalesce(broken, if(total_price BETWEEN (SELECT low FROM fences) AND (SELECT high FROM fences), 6, 5))
        AS broken
)
FROM checked
