-- uses: customer_totals
SELECT customer_id, country, orders AS total_orders, items AS total_items, revenue::DOUBLE AS total_revenue,
       revenue / orders AS avg_order_value, first_purchase, last_purchase, products AS unique_products,
       lifespan AS customer_lifespan_days, if(orders > 1, lifespan / orders, 0) AS avg_days_between_orders
FROM customer_totals
