-- uses: dim_order_type, dim_category, dim_dish, dim_modifier, fact_lines, named_receipts, fact_daily_plan_channel
SELECT table_name, accounting_month, row_count, CAST(amount AS decimal(24, 4)) AS amount
FROM (
    SELECT 'fact_receipt_line', accounting_month, count(*), sum(net_amount) FROM fact_lines GROUP BY 2
    UNION ALL SELECT 'fact_receipt', accounting_month, count(*), sum(total_net_amount) FROM named_receipts GROUP BY 2
    UNION ALL SELECT 'fact_daily_plan_channel', strftime(accounting_date, '%Y-%m'), count(*), sum(planned_amount)
        FROM fact_daily_plan_channel GROUP BY 2
    UNION ALL SELECT 'dim_order_type', 'all', count(*), NULL FROM dim_order_type
    UNION ALL SELECT 'dim_category', 'all', count(*), NULL FROM dim_category
    UNION ALL SELECT 'dim_dish', 'all', count(*), NULL FROM dim_dish
    UNION ALL SELECT 'dim_modifier', 'all', count(*), NULL FROM dim_modifier
    UNION ALL SELECT 'dq_multi_date_lines', 'all', count(*), sum(net_amount)
        FROM staged_lines WHERE accounting_dates_count > 1
    UNION ALL SELECT 'dq_modifier_lines', 'all', count(*), sum(net_amount) FROM staged_lines WHERE is_modifier
) AS sizes(table_name, accounting_month, row_count, amount)
