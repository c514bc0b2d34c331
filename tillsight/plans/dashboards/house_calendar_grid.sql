-- uses: filtered_houses
SELECT sale_date, strftime(sale_date, '%Y-%m') AS sale_month,
       strftime(sale_date, '%U')::INT + (dayofweek(date_trunc('year', sale_date)) <> 0)::INT AS week_no,
       dayofweek(sale_date)::INT + 1 AS weekday_no, day(sale_date)::INT AS day_no,
       count(*) AS houses, avg(price) AS avg_price
FROM filtered_houses WHERE is_sized AND sale_date IS NOT NULL GROUP BY sale_date
