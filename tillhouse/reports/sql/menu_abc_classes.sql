-- uses: fact_lines
WITH dishes AS (
    SELECT restaurant, dish_id, CAST(sum(net_amount) AS decimal(24, 4)) AS net_amount
    FROM fact_lines WHERE dish_id IS NOT NULL GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER by_sales AS position, sum(net_amount) OVER by_sales AS so_far,
        sum(net_amount) OVER (PARTITION BY restaurant) AS whole
    FROM dishes WHERE net_amount > 0
    WINDOW by_sales AS (PARTITION BY restaurant ORDER BY net_amount DESC, dish_id)
)
SELECT * EXCLUDE (so_far, whole), CAST(so_far AS double) / whole AS cumulative_share,
    CASE WHEN so_far - net_amount < 0.8 * whole THEN 'A' WHEN so_far - net_amount < 0.95 * whole THEN 'B' ELSE 'C' END
        AS abc_class
FROM ranked
