-- The sales that pass the building-year filter, and whether they pass both area filters as well.
SELECT *, sqft_living BETWEEN 370 AND 7480 AND sqft_lot BETWEEN 746 AND 1651359 AS is_sized
FROM house_sales WHERE yr_built BETWEEN DATE '1900-01-01' AND DATE '2015-01-01'
