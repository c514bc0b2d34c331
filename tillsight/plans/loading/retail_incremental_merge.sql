-- uses: complete_lines
WITH merged AS (
    SELECT 0 AS load_no, transaction_id AS place, *
    FROM retail_transactions ANTI JOIN complete_lines USING (invoice_no)
    UNION ALL BY NAME
    SELECT 1 AS load_no, row_seq AS place, * FROM complete_lines
), touched AS (
    SELECT customer_id FROM complete_lines
    UNION SELECT customer_id FROM retail_transactions SEMI JOIN complete_lines USING (invoice_no)
)
SELECT customer_id, first(country ORDER BY load_no, place) AS country,
       min(invoice_date) AS first_purchase_date, max(invoice_date) AS last_purchase_date,
       count(DISTINCT invoice_no) AS total_transactions, sum(total_price)::DOUBLE AS total_revenue,
       avg(total_price) AS avg_order_value,
       CASE WHEN customer_id NOT IN (SELECT customer_id FROM retail_transactions) THEN 'new'
            WHEN customer_id IN (SELECT customer_id FROM touched) THEN 'touched'
            ELSE 'untouched' END AS status
FROM merged GROUP BY customer_id
