-- uses: shop_sales_prepare
SELECT strftime(order_date, '%Y-%m') AS year_month, coalesce(city, 'Unknown') AS city, count(*) AS line_count,
       sum(quantity_ordered)::BIGINT AS quantity, fsum(sales) AS sales
FROM shop_sales_prepare GROUP BY ALL
