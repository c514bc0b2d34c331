SELECT coalesce(strftime(invoice_date, '%Y-%m'), 'unknown') AS year_month,
       CASE WHEN customer_id IS NULL THEN 'missing_customer'
            WHEN invoice_no LIKE 'C%' THEN 'cancelled'
            WHEN (quantity > 0 AND unit_price > 0) IS NOT TRUE THEN 'non_positive'
            WHEN description IS NULL THEN 'missing_description'
            WHEN invoice_no || stock_code || invoice_date || country IS NULL THEN 'missing_required'
            ELSE 'accepted' END AS outcome,
       count(*) AS row_count, coalesce(sum(quantity::DECIMAL(20, 0) * unit_price), 0)::DOUBLE AS amount
FROM retail_raw GROUP BY ALL
