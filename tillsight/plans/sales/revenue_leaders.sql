SELECT 'products' AS chart,
       row_number() OVER (ORDER BY sum(total_price) DESC, stock_code, description)::INT AS rank_no,
       stock_code AS entity, description AS name,
       left(description, 40) || if(length(description) > 40, '...', '') AS label,
       sum(total_price)::DOUBLE AS revenue
FROM retail_transactions WHERE description IS NOT NULL GROUP BY stock_code, description QUALIFY rank_no <= 10
UNION ALL
SELECT 'customers', row_number() OVER (ORDER BY sum(total_price) DESC, customer_id)::INT AS rank_no,
       customer_id::VARCHAR, 'Customer ' || customer_id, 'Customer ' || customer_id, sum(total_price)::DOUBLE
FROM retail_transactions GROUP BY customer_id QUALIFY rank_no <= 10
UNION ALL
SELECT 'countries', row_number() OVER (ORDER BY sum(total_price) DESC, country)::INT AS rank_no,
       country, country, country, sum(total_price)::DOUBLE
FROM retail_transactions GROUP BY country QUALIFY rank_no <= 10
