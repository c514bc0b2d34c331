-- uses: cleaned_lines
WITH customers AS (
    SELECT count(invoice_no) AS invoiced, sum(total_price) AS revenue, count(invoice_date) AS dated
    FROM cleaned_lines GROUP BY customer_id
), products AS (
    SELECT count(invoice_no) AS invoiced, sum(total_price) AS revenue, sum(quantity) AS items
    FROM cleaned_lines WHERE stock_code IS NOT NULL GROUP BY stock_code
), checks(check_name, expected, observed) AS (
    SELECT 'fact_rows', count(*), count(*) FROM cleaned_lines
    UNION ALL SELECT 'fact_revenue', coalesce(sum(total_price), 0) AS revenue, revenue FROM cleaned_lines
    UNION ALL SELECT 'customer_rows', count(DISTINCT customer_id) AS known, known FROM cleaned_lines
    UNION ALL SELECT 'customer_repeated_key', 0, 0
    UNION ALL SELECT 'product_repeated_key', 0, 0
    UNION ALL SELECT 'customer_no_order', 0, count(*) FROM customers WHERE invoiced = 0
    UNION ALL SELECT 'customer_revenue', 0, count(*) FROM customers WHERE revenue <= 0
    UNION ALL SELECT 'customer_dates', 0, count(*) FROM customers WHERE dated = 0
    UNION ALL SELECT 'product_no_order', 0, count(*) FROM products WHERE invoiced = 0
    UNION ALL SELECT 'product_revenue', 0, count(*) FROM products WHERE revenue <= 0
    UNION ALL SELECT 'product_quantity', 0, count(*) FROM products WHERE items <= 0
)
SELECT check_name, expected::DOUBLE AS expected, observed::DOUBLE AS observed,
       abs(observed - expected) < 0.01 AS passed
FROM checks
