-- uses: customer_dimension, product_dimension
SELECT 'customers' AS source, row_number() OVER (ORDER BY total_revenue DESC, customer_id)::INT AS rank_no,
       customer_id::VARCHAR AS entity, country AS detail, total_revenue, total_transactions AS volume
FROM customer_dimension QUALIFY rank_no <= 5
UNION ALL
SELECT 'products', row_number() OVER (ORDER BY total_revenue DESC, stock_code)::INT AS rank_no,
       stock_code, description, total_revenue, total_quantity_sold
FROM product_dimension QUALIFY rank_no <= 5
