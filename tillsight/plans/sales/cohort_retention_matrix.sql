-- uses: cohort_retention
SELECT cohort_month, cells[0] AS cohort_size, [cells[step::INT] FOR step IN range(last_index + 1)] AS customers
FROM (
    SELECT cohort_month, map(list(cohort_index), list(customers)) AS cells, max(max(cohort_index)) OVER () AS last_index
    FROM cohort_retention GROUP BY cohort_month
)
