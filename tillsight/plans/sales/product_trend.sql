SELECT stock_code, strftime(invoice_date, '%Y-%m') AS period, sum(quantity)::BIGINT AS quantity,
       sum(total_price)::DOUBLE AS revenue, count(DISTINCT invoice_no) AS orders,
       count(DISTINCT customer_id) AS customers
FROM retail_transactions GROUP BY ALL
