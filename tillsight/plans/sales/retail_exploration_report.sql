-- uses: customer_totals, buyer_mix_concentration, monthly_metrics_growth, weekday_hour_stats, country_stats
WITH described AS (
    SELECT sum(total_price) AS sold, row_number() OVER (ORDER BY sum(total_price) DESC) AS place
    FROM retail_transactions WHERE description IS NOT NULL GROUP BY stock_code, description
)
SELECT date_sub('day', min(first_purchase), max(last_purchase))::INT AS days_covered,
       coalesce(sum(revenue), 0)::DOUBLE AS total_revenue, count(*) AS customers,
       (SELECT count(DISTINCT stock_code) FROM retail_transactions) AS products,
       (SELECT count(DISTINCT country) FROM retail_transactions) AS countries,
       avg(revenue) AS avg_customer_value, avg(orders) AS avg_orders, median(lifespan) AS median_lifespan_days,
       100 * avg((orders = 1)::INT) AS one_time_pct,
       (SELECT revenue_pct FROM buyer_mix_concentration WHERE buyer_group = 'top_fifth') AS top_customers_pct,
       (SELECT 100 * sum(sold) FILTER (place <= 10) / nullif(sum(sold), 0) FROM described) AS top_products_pct,
       (SELECT first(month ORDER BY revenue DESC, month) FROM monthly_metrics_growth) AS peak_month,
       (SELECT label FROM weekday_hour_stats WHERE dimension = 'weekday' AND is_busiest) AS busiest_day,
       (SELECT slot FROM weekday_hour_stats WHERE dimension = 'hour' AND is_busiest) AS peak_hour,
       (SELECT country FROM country_stats WHERE rank_no = 1) AS main_country,
       (SELECT revenue_pct FROM country_stats WHERE rank_no = 1) AS main_country_pct,
       (SELECT max(revenue) FROM monthly_metrics_growth) AS peak_month_revenue,
       (SELECT avg(revenue) FROM monthly_metrics_growth) AS avg_monthly_revenue,
       (SELECT 100 * (arg_max(revenue, month) / nullif(arg_min(revenue, month), 0) - 1)
        FROM monthly_metrics_growth) AS revenue_growth_pct
FROM customer_totals
