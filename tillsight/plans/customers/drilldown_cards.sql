-- uses: customer_profiles, customer_top_products, product_details, product_top_countries
SELECT 'customer' AS kind, customer_id::VARCHAR AS card_key, coalesce(rank_no, 0) AS rank_no, country AS heading,
       total_orders, total_items AS total_quantity, total_revenue, stock_code AS entry_key, description AS entry_text,
       listed.total_quantity::DOUBLE AS entry_value, NULL::DOUBLE AS entry_pct
FROM customer_profiles LEFT JOIN customer_top_products AS listed USING (customer_id)
UNION ALL
SELECT 'product', stock_code, rank_no, description, total_orders, total_quantity, total_revenue, country, NULL,
       revenue, revenue_pct
FROM product_details JOIN product_top_countries USING (stock_code)
