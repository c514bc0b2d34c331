-- uses: rfm_clv_reports
SELECT customer_id, segment, value_segment, recency, frequency, monetary, predicted_clv,
       if(row_number() OVER best <= 10, row_number() OVER best, NULL)::INT AS top_rank
FROM rfm_clv_reports WHERE segment = 'Champions' OR value_segment = 'High Value'
WINDOW best AS (ORDER BY predicted_clv DESC, customer_id)
