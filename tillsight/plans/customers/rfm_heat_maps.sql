-- uses: rfm_grid
SELECT measure, r_score, max(cell) FILTER (f_score = 1) AS "1", max(cell) FILTER (f_score = 2) AS "2",
       max(cell) FILTER (f_score = 3) AS "3", max(cell) FILTER (f_score = 4) AS "4",
       max(cell) FILTER (f_score = 5) AS "5"
FROM (UNPIVOT rfm_grid ON avg_monetary, num_customers INTO NAME measure VALUE cell) GROUP BY ALL
