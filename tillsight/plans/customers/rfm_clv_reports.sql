-- uses: rfm_segments, predictive_clv
SELECT rfm_scores.*, segment, predicted_clv, value_segment
FROM rfm_scores JOIN rfm_segments USING (customer_id) JOIN predictive_clv USING (customer_id)
