WITH banded AS (
    SELECT *, CASE WHEN age >= 65 THEN '65+' WHEN age >= 50 THEN '50-64' WHEN age >= 35 THEN '35-49'
                   WHEN age >= 18 THEN '18-34' WHEN age >= 0 THEN '0-17' END AS age_band
    FROM hospital_visits
)
SELECT dimension, label, count(*) AS visits, count(satisfaction) AS rated, avg(satisfaction) AS avg_satisfaction,
       avg(wait_minutes) AS avg_wait, nullif(corr(wait_minutes, satisfaction), 'NaN') AS wait_correlation,
       if(rated > 0, rank() OVER (PARTITION BY dimension ORDER BY avg(satisfaction) DESC NULLS LAST), NULL)::INT
           AS rank_no
FROM (SELECT unnest(['all', 'department', 'gender', 'age_band']) AS dimension,
             unnest(['all', department, gender, age_band]) AS label, *
      FROM banded)
WHERE label IS NOT NULL GROUP BY dimension, label
