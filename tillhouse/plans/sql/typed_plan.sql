-- uses: plan_cells
-- The plan rows without a malformed date or amount.
SELECT source_row_number, loaded_at,
    max(raw_value) FILTER (column_name = 'accounting_date') AS date_text,
    CAST(max(moment) FILTER (column_name = 'accounting_date') AS date) AS accounting_date,
    max(amount) FILTER (column_name = 'planned_total_amount') AS planned_total_amount,
    coalesce(sum(amount) FILTER (is_channel), 0) AS channel_sum
FROM plan_cells
JOIN (SELECT source_row_number, loaded_at FROM raw_daily_plan) USING (source_row_number)
GROUP BY source_row_number, loaded_at
HAVING NOT bool_or(is_malformed AND NOT is_target)
