-- uses: parsed_cells
-- The parsed cells of the plan sheet; targets are the average columns, channels the six amounts beside the total.
SELECT *,
    starts_with(column_name, 'avg_') AS is_target,
    NOT is_target AND column_name NOT IN ('accounting_date', 'planned_total_amount') AS is_channel
FROM parsed_cells
WHERE source_table = 'raw_daily_plan'
