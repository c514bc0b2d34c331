WITH countries AS (
    PIVOT (SELECT country, indicator_name, amount FROM country_indicators
           WHERE report_year = 2020 AND NOT isnan(amount))
    ON indicator_name IN ('co2_per_capita', 'co2_total', 'population', 'gdp') USING max(amount)
)
SELECT row_number() OVER (ORDER BY co2_per_capita DESC, country)::INT AS rank_no, *
FROM countries WHERE population > 5000000 AND co2_per_capita IS NOT NULL QUALIFY rank_no <= 20
