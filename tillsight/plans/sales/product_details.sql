SELECT stock_code, first(description ORDER BY transaction_id) AS description,
       count(DISTINCT invoice_no) AS total_orders, count(DISTINCT customer_id) AS unique_customers,
       sum(quantity)::BIGINT AS total_quantity, sum(total_price)::DOUBLE AS total_revenue,
       avg(unit_price) AS avg_price, avg(quantity) AS avg_quantity,
       min(invoice_date)::DATE AS first_sale, max(invoice_date)::DATE AS last_sale
FROM retail_transactions GROUP BY stock_code
