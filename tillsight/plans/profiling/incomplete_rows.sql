SELECT * REPLACE (unit_price::DOUBLE AS unit_price)
FROM (FROM retail_raw EXCEPT ALL FROM retail_raw WHERE COLUMNS(*) IS NOT NULL)
