WITH lines AS (
    SELECT 'retail_raw' AS table_name, row_seq AS line_key, quantity::DECIMAL(20, 0) * unit_price AS total_price, *
    FROM retail_raw
    UNION ALL BY NAME
    SELECT 'retail_transactions' AS table_name, transaction_id AS line_key, * FROM retail_transactions
), counted AS (
    SELECT table_name,
           count(line_key) - count(invoice_no) AS null_invoice_no,
           count(line_key) - count(stock_code) AS null_stock_code,
           count(line_key) - count(quantity) AS null_quantity,
           count(line_key) - count(invoice_date) AS null_invoice_date,
           count(line_key) - count(unit_price) AS null_unit_price,
           count(line_key) - count(customer_id) AS null_customer_id,
           count(line_key) - count(country) AS null_country,
           count(line_key) - count(total_price) AS null_total_price,
           count(*) FILTER (quantity <= 0) AS nonpositive_quantity,
           count(*) FILTER (unit_price <= 0) AS nonpositive_unit_price,
           count(*) FILTER (total_price <= 0) AS nonpositive_total_price,
           count(*) FILTER (year(invoice_date) NOT BETWEEN 2009 AND 2012) AS year_range,
           count(line_key) - count(DISTINCT line_key) AS repeated_key,
           if(min(invoice_date) < max(invoice_date), 0, 1)::BIGINT AS date_span
    FROM (VALUES ('retail_raw'), ('retail_transactions')) AS names(table_name) LEFT JOIN lines USING (table_name)
    GROUP BY table_name
)
SELECT table_name, check_name, violations, violations = 0 AS passed
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE (table_name)) INTO NAME check_name VALUE violations)
