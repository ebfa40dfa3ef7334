-- uses: fact_lines
-- The distinct dishes that each receipt sold.
SELECT DISTINCT receipt_id, dish_id FROM fact_lines WHERE dish_id IS NOT NULL AND dish_qty > 0
