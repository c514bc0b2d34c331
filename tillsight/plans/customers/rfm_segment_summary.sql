-- uses: rfm_segments
SELECT segment, count(*) AS num_customers, avg(days_silent + 1) AS avg_recency, avg(orders) AS avg_frequency,
       avg(revenue) AS avg_monetary, sum(revenue)::DOUBLE AS total_revenue,
       100 * count(*) / sum(count(*)) OVER () AS customer_pct,
       100 * sum(revenue) / nullif(sum(sum(revenue)) OVER (), 0) AS revenue_pct,
       row_number() OVER (ORDER BY sum(revenue) DESC, segment)::INT AS rank_no
FROM rfm_segments JOIN customer_totals USING (customer_id) GROUP BY segment
