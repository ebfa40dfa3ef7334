-- uses: fact_lines
SELECT accounting_month, category_name,
    CAST(row_number() OVER (category ORDER BY net_amount DESC, dish_id) AS integer) AS position,
    dish_id, dish_name, net_amount, dish_qty,
    CAST(net_amount AS double) / nullif(sum(net_amount) OVER category, 0) AS category_share
FROM (
    SELECT accounting_month, category_name, dish_id, dish_name,
        CAST(sum(net_amount) AS decimal(24, 4)) AS net_amount, CAST(sum(dish_qty) AS decimal(24, 4)) AS dish_qty
    FROM fact_lines WHERE dish_id IS NOT NULL GROUP BY ALL
)
WINDOW category AS (PARTITION BY accounting_month, category_name)
QUALIFY position <= 5
