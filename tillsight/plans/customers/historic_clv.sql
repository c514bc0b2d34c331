-- uses: customer_totals
SELECT customer_id, revenue::DOUBLE AS historic_clv, orders AS total_orders, first_purchase, last_purchase,
       lifespan AS customer_lifespan_days, revenue / orders AS avg_order_value,
       if(row_number() OVER best <= 10, row_number() OVER best, NULL)::INT AS top_rank
FROM customer_totals WINDOW best AS (ORDER BY revenue DESC, customer_id)
