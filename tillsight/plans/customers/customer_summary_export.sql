-- uses: customer_totals
SELECT customer_id, orders AS num_orders, revenue::DOUBLE AS total_revenue, line_mean AS avg_order_value,
       first_purchase, last_purchase, products AS unique_products, country, lifespan AS customer_lifespan_days,
       CASE WHEN orders >= 10 AND revenue >= 1000 THEN 'VIP'
            WHEN orders >= 5 AND revenue >= 500 THEN 'Loyal'
            WHEN orders >= 3 THEN 'Regular'
            WHEN orders = 1 THEN 'One-Time'
            ELSE 'Occasional' END AS segment
FROM customer_totals
