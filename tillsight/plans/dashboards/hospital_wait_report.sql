SELECT scope, label, count(patient_id) AS visits, avg(wait_minutes) AS avg_wait, avg(surgery_minutes) AS avg_surgery,
       avg_wait / nullif(avg_surgery, 0) AS wait_surgery_ratio,
       coalesce(sum(surgery_minutes), 0) / 60 AS surgery_hours,
       count(*) FILTER (wait_minutes <= 30) AS within_target, count(*) FILTER (wait_minutes > 30) AS over_target,
       100 * within_target / nullif(within_target + over_target, 0) AS within_target_pct
FROM (SELECT unnest(['hospital', 'department']) AS scope, unnest(['all', department]) AS label, *
      FROM hospital_visits
      UNION ALL BY NAME SELECT 'hospital' AS scope, 'all' AS label)
WHERE label IS NOT NULL GROUP BY scope, label
