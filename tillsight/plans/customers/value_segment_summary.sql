-- uses: predictive_clv
SELECT value_segment,
       list_position(['High Value', 'Medium-High Value', 'Medium Value', 'Low-Medium Value', 'Low Value'],
                     value_segment) AS tier_no,
       count(*) AS num_customers, sum(predicted_clv) AS total_predicted_clv,
       avg(predicted_clv) AS avg_predicted_clv, min(predicted_clv) AS min_clv, max(predicted_clv) AS max_clv
FROM predictive_clv GROUP BY value_segment
