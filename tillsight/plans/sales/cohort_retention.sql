-- uses: cohort_lines
SELECT strftime(first_month, '%Y-%m') AS cohort_month,
       (date_diff('day', first_month, active_month) // 30)::INT AS cohort_index,
       count(DISTINCT customer_id) AS customers
FROM cohort_lines GROUP BY ALL
