-- uses: fact_lines
SELECT receipt_id, count(DISTINCT accounting_date) AS date_count, count(DISTINCT closed_at) AS closed_at_count,
    count(DISTINCT order_type_id) AS order_type_count, count(DISTINCT guest_qty) AS guest_qty_count,
    count(*) AS line_count, CAST(sum(net_amount) AS decimal(24, 4)) AS net_amount
FROM fact_lines
GROUP BY receipt_id
HAVING greatest(date_count, closed_at_count, order_type_count, guest_qty_count) > 1
