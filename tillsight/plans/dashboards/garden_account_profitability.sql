SELECT year(date_time)::INT AS year, account_id, account_name, country,
       coalesce(sum(sales_usd), 0)::DOUBLE AS sales, coalesce(sum(quantity), 0)::DOUBLE AS quantity,
       (coalesce(sum(sales_usd), 0) - coalesce(sum(cogs_usd), 0))::DOUBLE AS gross_profit,
       gross_profit / nullif(sales, 0) AS gp_ratio
FROM garden_sales LEFT JOIN garden_accounts USING (account_id)
WHERE date_time IS NOT NULL AND account_id IS NOT NULL GROUP BY year, account_id, account_name, country
