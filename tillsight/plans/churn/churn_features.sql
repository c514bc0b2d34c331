-- uses: customer_totals
WITH frequent AS (SELECT country FROM retail_transactions GROUP BY country ORDER BY count(*) DESC, country LIMIT 10)
SELECT customer_id, days_silent AS recency_days, orders AS frequency, revenue::DOUBLE AS monetary,
       line_mean AS avg_order_value, lifespan AS customer_age_days, items AS total_quantity,
       products AS unique_products, coalesce(line_deviation, 0) AS order_value_std,
       coalesce(line_deviation / nullif(line_mean, 0), 0) AS order_value_cv,
       if(orders > 1, lifespan / (orders - 1), 0) AS avg_days_between_orders,
       least_line::DOUBLE AS min_order_value, greatest_line::DOUBLE AS max_order_value,
       (greatest_line - least_line)::DOUBLE AS order_value_range,
       items / orders AS avg_items_per_order, products / orders AS product_diversity_ratio,
       (days_silent <= 30)::INT AS purchased_last_30_days, (days_silent <= 60)::INT AS purchased_last_60_days,
       if(country IN (SELECT country FROM frequent), country, 'Other') AS country_clean,
       (days_silent > 90)::INT AS is_churned
FROM customer_totals
