-- uses: rfm_scores
SELECT r_score, f_score, count(*) AS num_customers, avg(monetary) AS avg_monetary FROM rfm_scores GROUP BY ALL
