-- uses: garden_amounts
WITH months AS (
    SELECT product_type, metric, year * 12 + month - 1 AS month_no, sum(amount) AS whole,
           sum(amount) FILTER (in_past) AS past
    FROM garden_amounts GROUP BY ALL
), spine AS (
    SELECT product_type, metric,
           unnest((SELECT generate_series(min(month_no) // 12 * 12, max(month_no)) FROM months)) AS month_no
    FROM months GROUP BY product_type, metric
), compared AS (
    SELECT product_type, metric, (month_no // 12)::INT AS year, (month_no % 12 + 1)::INT AS month,
           coalesce(whole, 0) AS now, coalesce(shifted, 0) AS earlier
    FROM spine LEFT JOIN months USING (product_type, metric, month_no)
    LEFT JOIN (SELECT product_type, metric, month_no + 12 AS month_no, past AS shifted FROM months)
        USING (product_type, metric, month_no)
)
SELECT product_type, metric, year, month, now::DOUBLE AS month_value, earlier::DOUBLE AS prior_value,
       (sum(now) OVER so_far)::DOUBLE AS ytd, (sum(earlier) OVER so_far)::DOUBLE AS pytd
FROM compared WINDOW so_far AS (PARTITION BY product_type, metric, year ORDER BY month)
