-- uses: judged_raw_lines
WITH steps AS (
    SELECT step_no, reason,
           (SELECT count(*) FROM judged_raw_lines WHERE broken = step_no) AS rows_removed,
           (SELECT count(*) FROM judged_raw_lines WHERE broken > step_no) AS rows_left
    FROM (VALUES (1, 'missing_customer'), (2, 'cancelled'), (3, 'non_positive'), (4, 'missing_description'),
                 (5, 'outlier')) AS rules(step_no, reason)
)
SELECT *, 100 - 100 * rows_left / nullif((SELECT count(*) FROM retail_raw), 0) AS removed_pct FROM steps
