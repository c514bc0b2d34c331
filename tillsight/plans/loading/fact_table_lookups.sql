WITH newest AS (
    SELECT * FROM retail_transactions ORDER BY transaction_id DESC LIMIT 1
), found AS (
    SELECT 'customer' AS lookup, * FROM retail_transactions SEMI JOIN newest USING (customer_id)
    UNION ALL SELECT 'product', * FROM retail_transactions SEMI JOIN newest USING (stock_code)
    UNION ALL SELECT 'invoice', * FROM retail_transactions SEMI JOIN newest USING (invoice_no)
    UNION ALL
    SELECT 'date', * FROM retail_transactions WHERE invoice_date::DATE = (SELECT invoice_date::DATE FROM newest)
)
SELECT lookup, transaction_id, invoice_no, stock_code, description, quantity, invoice_date, customer_id,
       total_price::DOUBLE AS total_price
FROM found
