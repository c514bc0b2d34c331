-- Exact counts for every day, week and month, and for all time.
WITH dated AS (
    SELECT *, date_trunc('week', invoice_date)::DATE AS monday FROM retail_transactions
), periods AS (
    SELECT unnest(['D', 'W', 'M', 'all']) AS grain,
           unnest([strftime(invoice_date, '%Y-%m-%d'), concat(monday, '/', monday + 6),
                   strftime(invoice_date, '%Y-%m'), 'all']) AS period, *
    FROM dated
)
SELECT grain, period, count(*) AS line_count, sum(total_price)::DOUBLE AS revenue,
       count(DISTINCT customer_id) AS customers, count(DISTINCT invoice_no) AS orders,
       count(DISTINCT stock_code) AS products
FROM periods GROUP BY ALL
