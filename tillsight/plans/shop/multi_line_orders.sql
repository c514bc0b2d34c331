-- uses: shop_sales_prepare
SELECT * FROM shop_sales_prepare QUALIFY count(*) OVER (PARTITION BY order_id) > 1
