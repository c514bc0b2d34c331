-- One row per dated sale and metric, with its account's country and whether it lies up to the cutoff.
WITH dated AS (
    SELECT *, year(date_time)::INT AS year, month(date_time)::INT AS month,
           date_time::DATE <= max(date_time::DATE) OVER () - INTERVAL 12 MONTH AS in_past
    FROM garden_sales LEFT JOIN garden_accounts USING (account_id) WHERE date_time IS NOT NULL
)
SELECT year, month, in_past, country, product_name, coalesce(product_type, 'Unknown') AS product_type,
       unnest(['sales', 'quantity', 'gross_profit']) AS metric,
       unnest([coalesce(sales_usd, 0), coalesce(quantity, 0), coalesce(sales_usd, 0) - coalesce(cogs_usd, 0)])
           AS amount
FROM dated
