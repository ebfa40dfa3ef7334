-- uses: fact_lines
-- One row per receipt, with the name of its order type and its restaurant.
SELECT receipt_id,
    count(*) AS line_count,
    CAST(sum(net_amount) AS decimal(24, 4)) AS total_net_amount,
    CAST(sum(dish_qty) AS decimal(24, 4)) AS total_dish_qty,
    min(COLUMNS(['opened_at', 'order_type_id', 'restaurant'])),
    max(COLUMNS(['accounting_date', 'accounting_month', 'closed_at', 'guest_qty'])),
    coalesce(arg_min(order_type_name, order_type_id), '') AS order_type_name
FROM fact_lines
GROUP BY receipt_id
