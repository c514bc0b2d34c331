SELECT stock_code, arg_min(description, transaction_id) FILTER (description IS NOT NULL) AS description,
       avg(unit_price) AS avg_unit_price, sum(quantity)::BIGINT AS total_quantity_sold,
       sum(total_price)::DOUBLE AS total_revenue, count(DISTINCT invoice_no) AS num_transactions
FROM retail_transactions GROUP BY stock_code
