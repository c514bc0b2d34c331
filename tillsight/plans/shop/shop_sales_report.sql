-- uses: shop_sales_prepare
SELECT dimension, label, count(*) AS line_count, sum(quantity_ordered)::BIGINT AS quantity,
       fsum(price_each) AS price_sum, fsum(sales) AS sales, favg(price_each) AS avg_price
FROM (SELECT unnest(['month', 'hour', 'city', 'product']) AS dimension,
             unnest([month::VARCHAR, hour::VARCHAR, city, product]) AS label, *
      FROM shop_sales_prepare)
WHERE label IS NOT NULL GROUP BY dimension, label
