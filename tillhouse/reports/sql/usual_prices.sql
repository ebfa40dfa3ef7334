-- uses: priced_lines
-- Each dish's commonest unit price per day, the highest on ties.
SELECT dish_id, accounting_date, unit_price AS usual_price
FROM priced_lines
GROUP BY dish_id, accounting_date, unit_price
QUALIFY row_number() OVER (PARTITION BY dish_id, accounting_date ORDER BY count(*) DESC, unit_price DESC) = 1
