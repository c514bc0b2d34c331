-- uses: line_pairs
SELECT row_number() OVER (ORDER BY pair_count DESC, first_product, second_product)::INT AS rank_no, *
FROM (SELECT least(earlier_product, later_product) AS first_product,
             greatest(earlier_product, later_product) AS second_product, count(*) AS pair_count
      FROM line_pairs GROUP BY ALL)
QUALIFY rank_no <= 10
