-- uses: rfm_segment_summary, at_risk_high_value
WITH of_customers AS (
    SELECT count(DISTINCT segment)::INT AS segment_count, 100 * avg((segment = 'Champions')::INT) AS champions_pct,
           (SELECT segment FROM rfm_segment_summary WHERE rank_no = 1) AS top_segment,
           (SELECT revenue_pct FROM rfm_segment_summary WHERE rank_no = 1) AS top_segment_revenue_pct,
           avg(monetary) AS avg_historic_clv,
           count(*) FILTER (segment IN ('Need Attention', 'About to Sleep', 'At Risk')) AS retention_customers
    FROM rfm_segments JOIN rfm_scores USING (customer_id)
), of_buyers AS (
    SELECT avg(predicted_clv) AS avg_predicted_clv, coalesce(sum(predicted_clv), 0) AS total_predicted_clv,
           100 * avg((value_segment = 'High Value')::INT) AS high_value_pct,
           100 * sum(if(in_top, monetary, 0)) / nullif(sum(monetary), 0) AS top_fifth_revenue_pct,
           (SELECT count(*) FROM at_risk_high_value) AS at_risk_customers,
           0.15 * total_predicted_clv AS retention_uplift
    FROM (SELECT *, row_number() OVER (ORDER BY monetary DESC) <= count(*) OVER () // 5 AS in_top
          FROM rfm_clv_reports)
)
SELECT * FROM of_customers POSITIONAL JOIN of_buyers
