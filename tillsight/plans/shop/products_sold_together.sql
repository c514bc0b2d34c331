-- uses: line_pairs
SELECT row_number() OVER (ORDER BY count(*) DESC, earlier_product, later_product)::INT AS rank_no,
       earlier_product AS first_product, later_product AS second_product, count(*) AS pair_count
FROM line_pairs GROUP BY earlier_product, later_product QUALIFY rank_no <= 10
