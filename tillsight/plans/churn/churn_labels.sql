-- uses: customer_totals
SELECT customer_id, last_purchase AS last_purchase_date, days_silent AS days_since_last_purchase,
       (days_silent > 90)::INT AS is_churned
FROM customer_totals
