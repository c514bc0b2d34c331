-- uses: parsed_shop_rows
SELECT row_seq, order_id, product, units AS quantity_ordered, price AS price_each, ordered_at AS order_date,
       purchase_address, units * price AS sales, month(ordered_at)::INT AS month, hour(ordered_at)::INT AS hour,
       minute(ordered_at)::INT AS minute,
       nullif(trim(string_split(purchase_address, ',')[2], ' '), '') || ' ('
           || nullif(string_split(trim(string_split(purchase_address, ',')[3], ' '), ' ')[1], '') || ')' AS city
FROM parsed_shop_rows
WHERE NOT has_gap AND units IS NOT NULL AND price IS NOT NULL AND ordered_at IS NOT NULL
