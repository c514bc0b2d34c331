WITH measured AS (
    SELECT row_seq, unnest(range(5)) AS place,
           unnest(['avg_session_length', 'time_on_app', 'time_on_website', 'length_of_membership',
                   'yearly_amount_spent']) AS measure,
           unnest([avg_session_length, time_on_app, time_on_website, length_of_membership,
                   yearly_amount_spent]) AS v
    FROM member_spend
), binned AS (
    SELECT *, min(v) OVER alike AS lo, max(v) OVER alike AS hi,
           if(lo = hi, 10, least(floor((20 * (v - lo)) / (hi - lo)), 19))::INT AS bin_no
    FROM measured WHERE isfinite(v) WINDOW alike AS (PARTITION BY measure)
)
SELECT x.measure AS x_column, y.measure AS y_column, x.bin_no AS x_bin, y.bin_no AS y_bin, count(*) AS row_count
FROM binned AS x JOIN binned AS y USING (row_seq) WHERE x.place <= y.place GROUP BY ALL
