SELECT customer_id,
       row_number() OVER (PARTITION BY customer_id ORDER BY sum(quantity) DESC, stock_code, description)::INT
           AS rank_no,
       stock_code, description, sum(quantity)::BIGINT AS total_quantity
FROM retail_transactions WHERE description IS NOT NULL
GROUP BY customer_id, stock_code, description QUALIFY rank_no <= 5
