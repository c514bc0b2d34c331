WITH span AS (SELECT min(date_time)::DATE AS earliest, max(date_time)::DATE AS latest FROM garden_sales),
days AS (
    SELECT latest, unnest(generate_series(make_date(year(earliest), 1, 1), make_date(year(latest), 12, 31),
                                          INTERVAL 1 DAY))::DATE AS calendar_date
    FROM span
)
SELECT calendar_date, year(calendar_date)::INT AS year, month(calendar_date)::INT AS month,
       calendar_date <= latest - INTERVAL 12 MONTH AS in_past
FROM days
