-- uses: basket_dishes
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY dish_id) AS baskets FROM basket_dishes QUALIFY baskets >= 5
)
SELECT a.dish_id AS dish_a, b.dish_id AS dish_b, count(*) AS pair_count, a.baskets AS count_a, b.baskets AS count_b,
    count(*) / a.baskets AS confidence_a_to_b, count(*) / b.baskets AS confidence_b_to_a,
    count(*) * (SELECT count(DISTINCT receipt_id) FROM basket_dishes) / (a.baskets * b.baskets) AS lift
FROM counted AS a
JOIN counted AS b ON a.receipt_id = b.receipt_id AND a.dish_id < b.dish_id
GROUP BY a.dish_id, b.dish_id, a.baskets, b.baskets
HAVING count(*) >= 5
