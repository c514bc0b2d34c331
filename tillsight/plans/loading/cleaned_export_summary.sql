-- uses: cleaned_lines
SELECT min(invoice_date) AS first_time, max(invoice_date) AS last_time,
       date_sub('day', first_time, last_time)::INT AS duration_days, count(*) AS line_count,
       count(DISTINCT customer_id) AS customers, count(DISTINCT invoice_no) AS orders,
       count(DISTINCT stock_code) AS products, count(DISTINCT country) AS countries,
       coalesce(sum(quantity), 0)::BIGINT AS total_items, coalesce(sum(total_price), 0)::DOUBLE AS total_revenue,
       avg(total_price) AS avg_line_value, median(total_price::DOUBLE) AS median_line_value,
       total_revenue / nullif(customers, 0) AS revenue_per_customer,
       count(DISTINCT (customer_id, invoice_no)) FILTER (invoice_no IS NOT NULL) / nullif(customers, 0)
           AS orders_per_customer,
       (SELECT country FROM cleaned_lines WHERE country IS NOT NULL
        GROUP BY country ORDER BY sum(total_price) DESC, country LIMIT 1) AS top_country
FROM cleaned_lines
