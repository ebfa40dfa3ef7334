-- uses: basket_dishes
-- Sets grow by one larger dish id at a time, for as long as they stay frequent.
WITH RECURSIVE sizes AS (
    SELECT count(DISTINCT receipt_id) AS baskets, greatest(10, baskets / 1000) AS needed FROM basket_dishes
), held(receipt_id, dish_ids, last_id, set_size) AS (
    SELECT receipt_id, dish_id, dish_id, 1 FROM basket_dishes
    QUALIFY count(*) OVER (PARTITION BY dish_id) >= (SELECT needed FROM sizes)
    UNION ALL
    SELECT receipt_id, dish_ids || '|' || dish_id, dish_id, set_size + 1
    FROM held JOIN basket_dishes USING (receipt_id)
    WHERE dish_id > last_id
    QUALIFY count(*) OVER (PARTITION BY dish_ids, dish_id) >= (SELECT needed FROM sizes)
)
SELECT dish_ids, set_size, count(*) AS basket_count, count(*) / (SELECT baskets FROM sizes) AS support
FROM held
WHERE set_size > 1
GROUP BY dish_ids, set_size
