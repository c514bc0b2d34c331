-- uses: filtered_houses
SELECT view_rating, condition_rating,
       list_position(['Excellent', 'Good', 'Average', 'Fair', 'No View'], view_rating) AS view_order,
       list_position(['Poor- Worn out', 'Fair- Badly worn', 'Average', 'Good', 'Very Good'], condition_rating)
           AS condition_order,
       count(*) AS houses, avg(price) AS avg_price
FROM filtered_houses
WHERE is_sized AND view_rating IS NOT NULL AND condition_rating IS NOT NULL
  AND strftime(sale_date, '%Y-%m') = '2014-07' AND day(sale_date) IN (7, 8, 9, 10, 11, 16, 25, 26)
GROUP BY view_rating, condition_rating
