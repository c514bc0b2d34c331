WITH entries AS (SELECT invoice_no, stock_code, count(*) AS lines FROM retail_transactions GROUP BY ALL),
pairs AS (
    SELECT own.stock_code, other.stock_code AS partner_code, sum(own.lines * other.lines)::BIGINT AS pair_count
    FROM entries AS own JOIN entries AS other USING (invoice_no)
    WHERE own.stock_code <> other.stock_code GROUP BY ALL
)
SELECT stock_code, row_number() OVER (PARTITION BY stock_code ORDER BY pair_count DESC, partner_code)::INT AS rank_no,
       partner_code, pair_count
FROM pairs QUALIFY rank_no <= 10
