-- uses: customer_totals
WITH placed AS (
    SELECT customer_id, days_silent + 1 AS recency, orders AS frequency, revenue::DOUBLE AS monetary,
           quantile_cont(days_silent + 1, [0.2, 0.4, 0.6, 0.8]) OVER () AS edges,
           row_number() OVER (ORDER BY orders, customer_id) - 1 AS f_place,
           row_number() OVER (ORDER BY revenue, customer_id) - 1 AS m_place,
           greatest(count(*) OVER () - 1, 1) AS last_place
    FROM customer_totals
)
SELECT customer_id, recency, frequency, monetary,
       (5 - len([edge FOR edge IN edges IF round(edge, 6) < recency]))::INT AS r_score,
       greatest(1, ceil(5 * f_place / last_place))::INT AS f_score,
       greatest(1, ceil(5 * m_place / last_place))::INT AS m_score,
       concat(r_score, f_score, m_score) AS rfm_score, r_score + f_score + m_score AS total_score
FROM placed
