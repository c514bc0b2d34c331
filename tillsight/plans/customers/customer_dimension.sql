-- uses: customer_totals
SELECT customer_id, country, first_purchase AS first_purchase_date, last_purchase AS last_purchase_date,
       orders AS total_transactions, revenue::DOUBLE AS total_revenue, line_mean AS avg_order_value
FROM customer_totals
