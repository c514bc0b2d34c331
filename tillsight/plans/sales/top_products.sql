WITH products AS (
    SELECT stock_code, description, count(DISTINCT invoice_no) AS num_orders,
           count(DISTINCT customer_id) AS num_customers, sum(quantity)::BIGINT AS total_quantity,
           sum(total_price)::DOUBLE AS total_revenue, total_quantity / num_orders AS quantity_per_order
    FROM retail_transactions WHERE description IS NOT NULL GROUP BY stock_code, description
), scored AS (
    SELECT unnest(['orders', 'customers', 'quantity', 'revenue']) AS ranked_by,
           unnest([num_orders, num_customers, total_quantity, total_revenue]) AS score, *
    FROM products
)
SELECT ranked_by,
       row_number() OVER (PARTITION BY ranked_by ORDER BY score DESC, stock_code, description)::INT AS rank_no,
       * EXCLUDE (ranked_by, score)
FROM scored QUALIFY rank_no <= 20
