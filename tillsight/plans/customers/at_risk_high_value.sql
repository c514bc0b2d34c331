-- uses: rfm_clv_reports
SELECT customer_id, segment, value_segment, rfm_score, recency, frequency, monetary, predicted_clv,
       if(row_number() OVER best <= 10, row_number() OVER best, NULL)::INT AS top_rank
FROM rfm_clv_reports
WHERE segment IN ('At Risk', 'Cannot Lose Them', 'About to Sleep')
  AND monetary > (SELECT quantile_cont(monetary, 0.75) FROM rfm_clv_reports)
WINDOW best AS (ORDER BY monetary DESC, customer_id)
