-- uses: named_receipts, current_plan, plan_cells
WITH averages AS (
    SELECT accounting_date, split_part(plan_channel, '_', 1) AS channel_group, count(*) AS receipt_count,
        CAST(sum(total_net_amount) AS double) / count(*) AS avg_check,
        CAST(sum(total_net_amount) FILTER (guest_qty > 0) AS double) / sum(guest_qty) FILTER (guest_qty > 0)
            AS avg_per_guest
    FROM named_receipts
    JOIN order_type_channels USING (order_type_name)
    WHERE order_type_name <> '' AND plan_channel IN ('restaurant', 'delivery', 'banquet_own', 'banquet_cb')
    GROUP BY ALL
), targets AS (
    SELECT accounting_date, column_name, amount FROM current_plan JOIN plan_cells USING (source_row_number)
)
SELECT a.*, c.amount AS target_check, g.amount AS target_per_guest
FROM averages AS a
LEFT JOIN targets AS c ON c.accounting_date = a.accounting_date AND c.column_name = 'avg_check_' || channel_group
LEFT JOIN targets AS g ON g.accounting_date = a.accounting_date AND g.column_name = 'avg_guest_' || channel_group
