-- uses: garden_amounts
-- The sales of 2023, and those of 2022 up to the cutoff, in separate columns.
SELECT month, country, product_name, if(year = 2023, amount, 0) AS now, if(year = 2022, amount, 0) AS earlier
FROM garden_amounts WHERE metric = 'sales' AND (year = 2023 OR year = 2022 AND in_past)
