-- uses: judged_raw_lines
SELECT row_seq, invoice_no, stock_code,
       regexp_replace(description, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') AS description,
       quantity, invoice_date, unit_price, customer_id,
       regexp_replace(country, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') AS country,
       total_price, year(invoice_date)::INT AS year, month(invoice_date)::INT AS month,
       strftime(invoice_date, '%Y-%m') AS year_month, dayname(invoice_date) AS day_of_week
FROM judged_raw_lines WHERE broken = 6
