-- uses: cleaned_lines
SELECT * REPLACE (unit_price::DOUBLE AS unit_price, total_price::DOUBLE AS total_price) FROM cleaned_lines
