-- uses: parsed_shop_rows
SELECT row_seq, source_file, order_id, product, quantity_ordered, price_each, order_date, purchase_address,
       CASE WHEN has_gap THEN 'incomplete'
            WHEN order_date LIKE 'Or%' THEN 'repeated_header'
            WHEN units IS NULL THEN 'unparsable_quantity_ordered'
            WHEN price IS NULL THEN 'unparsable_price_each'
            WHEN ordered_at IS NULL THEN 'unparsable_order_date' END AS reason
FROM parsed_shop_rows WHERE reason IS NOT NULL
