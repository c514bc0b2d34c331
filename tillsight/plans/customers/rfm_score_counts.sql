-- uses: rfm_segments
WITH labels AS (
    SELECT COLUMNS('^([rfm]_score|total_score|segment)$')::VARCHAR
    FROM (SELECT * FROM rfm_scores NATURAL JOIN rfm_segments)
)
SELECT column_name, "value", count(*) AS row_count
FROM (UNPIVOT labels ON COLUMNS(*) INTO NAME column_name VALUE "value") GROUP BY ALL
