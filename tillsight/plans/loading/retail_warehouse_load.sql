-- uses: cleaned_lines
SELECT 'transactions' AS table_name, count(*) AS row_count, coalesce(sum(total_price), 0)::DOUBLE AS revenue,
       count(DISTINCT invoice_no) AS order_count
FROM cleaned_lines
UNION ALL
SELECT 'customers', count(DISTINCT customer_id), coalesce(sum(total_price), 0)::DOUBLE,
       count(DISTINCT (customer_id, invoice_no)) FILTER (invoice_no IS NOT NULL)
FROM cleaned_lines
UNION ALL
SELECT 'products', count(DISTINCT stock_code), coalesce(sum(total_price), 0)::DOUBLE,
       count(DISTINCT (stock_code, invoice_no)) FILTER (invoice_no IS NOT NULL)
FROM cleaned_lines WHERE stock_code IS NOT NULL
