-- uses: fact_lines
-- Dishes sold for money, with the unit price rounded to two places in whole numbers.
SELECT *,
    CAST((CAST(net_amount * 10000 AS hugeint) * 200 + CAST(dish_qty * 10000 AS hugeint))
         // (CAST(dish_qty * 10000 AS hugeint) * 2) * 0.01 AS decimal(18, 2)) AS unit_price
FROM fact_lines
WHERE dish_id IS NOT NULL AND dish_qty > 0 AND net_amount > 0
