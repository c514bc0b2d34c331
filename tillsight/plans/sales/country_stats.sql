SELECT row_number() OVER (ORDER BY sum(total_price) DESC, country)::INT AS rank_no, country,
       sum(total_price)::DOUBLE AS revenue, count(DISTINCT customer_id) AS customers,
       count(DISTINCT invoice_no) AS orders,
       100 * sum(total_price) / nullif(sum(sum(total_price)) OVER (), 0) AS revenue_pct
FROM retail_transactions GROUP BY country QUALIFY rank_no <= 15
