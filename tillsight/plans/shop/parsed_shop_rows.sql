-- Each line of the monthly files with its three parsed values, which are null where the text does not fit.
SELECT *,
       if(regexp_full_match(quantity_ordered, ' *[+-]?\d+ *'), try_cast(quantity_ordered AS BIGINT), NULL) AS units,
       if(regexp_full_match(price_each, ' *[+-]?[\d.]+ *'), try_cast(price_each AS DOUBLE), NULL) AS price,
       CASE WHEN regexp_full_match(order_date, ' *\d\d/\d\d/\d{4} \d\d:\d\d *')
                THEN try_strptime(trim(order_date), '%m/%d/%Y %H:%M')
            WHEN regexp_full_match(order_date, ' *\d\d/\d\d/\d\d \d\d:\d\d *')
                THEN try_strptime(trim(order_date)[:6] || '20' || trim(order_date)[7:], '%m/%d/%Y %H:%M')
       END AS ordered_at,
       order_id || product || quantity_ordered || price_each || order_date || purchase_address IS NULL AS has_gap
FROM shop_order_rows
