-- uses: filtered_houses
WITH july AS (
    SELECT * FROM filtered_houses WHERE strftime(sale_date, '%Y-%m') = '2014-07'
), binned AS (
    SELECT sheet, floor(x)::BIGINT AS bin_no, price
    FROM (SELECT unnest(['price', 'bedrooms', 'bathrooms']) AS sheet,
                 unnest([price / 31258, bedrooms / 1.226, bathrooms / 0.699]) AS x, price
          FROM july WHERE is_sized)
    WHERE isfinite(x)
), entries(sheet, label, price, counted) AS (
    SELECT sheet, bin_no::VARCHAR, price, 1 FROM binned
    UNION ALL SELECT sheet, unnest(range(min(bin_no), max(bin_no)))::VARCHAR, NULL, 0 FROM binned GROUP BY sheet
    UNION ALL SELECT 'view_condition', view_rating || '|' || condition_rating, price, 1 FROM july WHERE is_sized
    UNION ALL SELECT 'calendar', sale_date::VARCHAR, price, 1 FROM july WHERE is_sized
    UNION ALL SELECT 'daily', sale_date::VARCHAR, price, 1 FROM july
    UNION ALL SELECT 'zipcode', printf('%05d', zipcode), price, 1 FROM july
)
SELECT sheet, label, sum(counted)::BIGINT AS houses, avg(price) AS avg_price
FROM entries WHERE label IS NOT NULL GROUP BY ALL
