SELECT invoice_date::DATE AS sale_date, country, count(*) AS line_count, sum(total_price)::DOUBLE AS revenue,
       count(DISTINCT invoice_no) AS orders, count(DISTINCT customer_id) AS customers
FROM retail_transactions GROUP BY ALL
