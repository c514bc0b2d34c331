SELECT stock_code, row_number() OVER (product ORDER BY sold DESC, country)::INT AS rank_no, country,
       sold::DOUBLE AS revenue, if(sum(sold) OVER product > 0, 100 * sold / sum(sold) OVER product, 0) AS revenue_pct
FROM (SELECT stock_code, country, sum(total_price) AS sold FROM retail_transactions GROUP BY ALL)
WINDOW product AS (PARTITION BY stock_code) QUALIFY rank_no <= 5
