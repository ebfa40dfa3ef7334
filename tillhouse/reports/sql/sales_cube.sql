-- uses: fact_lines
SELECT CAST(grouping(l.accounting_month, l.category_name, l.order_type_name) AS integer) AS rolled_up,
    coalesce(l.accounting_month, '*') AS accounting_month,
    coalesce(l.category_name, '*') AS category_name,
    coalesce(l.order_type_name, '*') AS order_type_name,
    count(*) AS line_count, count(DISTINCT receipt_id) AS receipt_count,
    CAST(sum(dish_qty) AS decimal(24, 4)) AS dish_qty, CAST(sum(net_amount) AS decimal(24, 4)) AS net_amount
FROM fact_lines AS l
GROUP BY CUBE (l.accounting_month, l.category_name, l.order_type_name)
