-- uses: shop_sales_prepare
SELECT order_id, count(*) AS line_count, list(product ORDER BY row_seq) AS products,
       string_agg(product, ',' ORDER BY row_seq) AS basket
FROM shop_sales_prepare GROUP BY order_id HAVING count(*) > 1
