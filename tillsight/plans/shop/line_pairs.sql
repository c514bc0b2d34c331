-- uses: shop_sales_prepare
SELECT earlier.product AS earlier_product, later.product AS later_product
FROM shop_sales_prepare AS earlier JOIN shop_sales_prepare AS later USING (order_id)
WHERE earlier.row_seq < later.row_seq
