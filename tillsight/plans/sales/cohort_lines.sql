-- Each line's customer and month, with the month of that customer's first purchase.
SELECT customer_id, date_trunc('month', invoice_date) AS active_month,
       date_trunc('month', min(invoice_date) OVER (PARTITION BY customer_id)) AS first_month
FROM retail_transactions
