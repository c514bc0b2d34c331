-- uses: rfm_scores, predictive_clv
-- Bin positions are rounded to nine places, so that an amount exactly on an edge stays on it.
WITH measured AS (
    SELECT unnest(['recency', 'frequency', 'monetary']) AS metric, unnest([recency, frequency, monetary]) AS x
    FROM rfm_scores
    UNION ALL SELECT 'predicted_clv', predicted_clv FROM predictive_clv
    UNION ALL SELECT 'log_monetary', log10(monetary + 1) FROM rfm_scores WHERE monetary > -1
    UNION ALL SELECT 'log_predicted_clv', log10(predicted_clv + 1) FROM predictive_clv WHERE predicted_clv > -1
), axes AS (
    SELECT metric, if(min(x) = max(x), 0.5, 0) AS margin, min(x) - margin AS lo, max(x) + margin AS hi,
           median(x) AS median
    FROM measured GROUP BY metric
), placed AS (
    SELECT metric, x, least(floor(round(50 * (x - lo) / (hi - lo), 9)), 49)::INT AS bin_no
    FROM measured JOIN axes USING (metric)
)
SELECT metric, bin_no, lo + (hi - lo) * bin_no / 50 AS lower_edge, lo + (hi - lo) * (bin_no + 1) / 50 AS upper_edge,
       count(x) AS customers, median
FROM (SELECT *, unnest(range(50))::INT AS bin_no FROM axes) LEFT JOIN placed USING (metric, bin_no) GROUP BY ALL
