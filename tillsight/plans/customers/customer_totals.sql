-- One row per customer of the stored lines, with the measures that several statements share.
SELECT customer_id, arg_min(country, transaction_id) AS country,
       count(DISTINCT invoice_no) AS orders, count(DISTINCT stock_code) AS products,
       sum(quantity)::BIGINT AS items, sum(total_price) AS revenue,
       sum(total_price)::DOUBLE / count(*) AS line_mean, stddev_samp(total_price) AS line_deviation,
       min(total_price) AS least_line, max(total_price) AS greatest_line,
       min(invoice_date) AS first_purchase, max(invoice_date) AS last_purchase,
       date_sub('day', first_purchase, last_purchase)::INT AS lifespan,
       date_sub('day', max(invoice_date), max(max(invoice_date)) OVER ())::INT AS days_silent,
       date_sub('day', min(invoice_date), max(max(invoice_date)) OVER ())::INT AS days_known
FROM retail_transactions GROUP BY customer_id
