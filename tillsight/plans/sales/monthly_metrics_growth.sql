WITH months AS (
    SELECT strftime(invoice_date, '%Y-%m') AS month, sum(total_price)::DOUBLE AS revenue,
           count(DISTINCT customer_id) AS unique_customers, count(DISTINCT invoice_no) AS orders,
           count(DISTINCT stock_code) AS unique_products
    FROM retail_transactions GROUP BY ALL
)
SELECT *, revenue / orders AS avg_order_value, revenue / unique_customers AS revenue_per_customer,
       100 * (revenue / nullif(lag(revenue, 1) OVER (ORDER BY month), 0) - 1) AS mom_growth,
       100 * (revenue / nullif(lag(revenue, 12) OVER (ORDER BY month), 0) - 1) AS yoy_growth
FROM months
