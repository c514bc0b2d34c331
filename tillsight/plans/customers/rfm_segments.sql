-- uses: rfm_scores
SELECT customer_id, r_score, f_score, m_score,
       CASE WHEN rfm_score GLOB '[45][45][45]' THEN 'Champions'
            WHEN rfm_score GLOB '[3-5][45]?' THEN 'Loyal Customers'
            WHEN rfm_score GLOB '[45][23]?' THEN 'Potential Loyalists'
            WHEN rfm_score GLOB '[45][12]?' THEN 'Recent Customers'
            WHEN rfm_score GLOB '[3-5][2-5][2-5]' THEN 'Promising'
            WHEN rfm_score GLOB '[23]??' THEN 'Need Attention'
            WHEN rfm_score GLOB '[12][2-5]?' THEN 'About to Sleep'
            WHEN rfm_score GLOB '[12][12][12]' THEN 'Hibernating'
            ELSE 'Lost' END AS segment
FROM rfm_scores
