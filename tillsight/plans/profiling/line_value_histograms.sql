-- Bin positions are rounded to nine places, so that an amount exactly on an edge stays on it.
WITH measured AS (
    SELECT 'linear' AS scale, total_price::DOUBLE AS x FROM retail_transactions
    UNION ALL SELECT 'log', log10(total_price + 1) FROM retail_transactions WHERE total_price > -1
), axes AS (
    SELECT scale, if(min(x) = max(x), 0.5, 0) AS margin, min(x) - margin AS lo, max(x) + margin AS hi,
           median(x) AS median
    FROM measured GROUP BY scale
), placed AS (
    SELECT scale, x, least(floor(round(50 * (x - lo) / (hi - lo), 9)), 49)::INT AS bin_no
    FROM measured JOIN axes USING (scale)
)
SELECT scale, bin_no, lo + (hi - lo) * bin_no / 50 AS lower_edge, lo + (hi - lo) * (bin_no + 1) / 50 AS upper_edge,
       count(x) AS line_count, median
FROM (SELECT *, unnest(range(50))::INT AS bin_no FROM axes) LEFT JOIN placed USING (scale, bin_no) GROUP BY ALL
