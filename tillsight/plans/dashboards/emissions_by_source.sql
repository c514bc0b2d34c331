WITH totals AS (
    SELECT report_year, source, coalesce(fsum(tonnes) FILTER (NOT isnan(tonnes)), 0) AS total
    FROM (SELECT report_year, unnest(['coal', 'oil', 'gas', 'cement']) AS source,
                 unnest([coal, oil, gas, cement]) AS tonnes
          FROM fuel_emissions)
    GROUP BY ALL
)
SELECT *, 100 * total / nullif(sum(total) OVER (PARTITION BY report_year), 0) AS share_pct,
       row_number() OVER (PARTITION BY report_year ORDER BY total DESC, source)::INT AS rank_no
FROM totals
