-- uses: garden_amounts
WITH years AS (
    SELECT year, metric, sum(amount) AS whole, sum(amount) FILTER (in_past) AS past FROM garden_amounts GROUP BY ALL
), spine AS (
    SELECT metric, unnest(generate_series(min(year), max(year)))::INT AS year FROM years GROUP BY metric
), compared AS (
    SELECT spine.year, spine.metric, coalesce(this.whole, 0) AS now, coalesce(before.past, 0) AS earlier
    FROM spine LEFT JOIN years AS this USING (metric, year)
    LEFT JOIN years AS before ON before.metric = spine.metric AND before.year = spine.year - 1
)
SELECT year, metric, now::DOUBLE AS ytd, earlier::DOUBLE AS pytd, (now - earlier)::DOUBLE AS change,
       100 * change / nullif(pytd, 0) AS change_pct,
       sum(now) FILTER (metric = 'gross_profit') OVER (PARTITION BY year)
           / nullif(sum(now) FILTER (metric = 'sales') OVER (PARTITION BY year), 0) AS gp_ratio
FROM compared
