-- uses: rfm_clv_reports
SELECT segment, count(*) AS num_customers, sum(monetary) AS historic_revenue,
       sum(predicted_clv) AS total_predicted_clv, avg(predicted_clv) AS avg_predicted_clv,
       row_number() OVER (ORDER BY sum(predicted_clv) DESC, segment)::INT AS rank_no
FROM rfm_clv_reports GROUP BY segment
