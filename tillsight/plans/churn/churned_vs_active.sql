-- uses: compared_features
SELECT feature, avg(x) FILTER (is_churned = 1) AS churned_mean, avg(x) FILTER (is_churned = 0) AS active_mean,
       churned_mean - active_mean AS difference,
       count(*) FILTER (is_churned = 1) AS churned_customers, count(*) FILTER (is_churned = 0) AS active_customers
FROM compared_features GROUP BY feature
