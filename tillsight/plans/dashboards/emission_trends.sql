-- uses: top_per_capita_emitters
SELECT country, report_year, amount AS co2_per_capita, min(report_year) OVER series AS base_year,
       amount - arg_min(amount, report_year) OVER series AS change,
       100 * change / nullif(arg_min(amount, report_year) OVER series, 0) AS change_pct
FROM country_indicators SEMI JOIN top_per_capita_emitters USING (country)
WHERE indicator_name = 'co2_per_capita' AND report_year BETWEEN 2000 AND 2020 AND NOT isnan(amount)
WINDOW series AS (PARTITION BY country)
