-- uses: dimension_members, fact_lines, named_receipts, fact_daily_plan_channel
WITH key_values(constraint_name, value) AS (
    SELECT 'staging_key', receipt_line_id
    FROM described_lines JOIN raw_receipt_lines USING (source_sheet, source_row_number)
    UNION ALL SELECT 'plan_date_unique', CAST(accounting_date AS varchar)
    FROM typed_plan WHERE accounting_date IS NOT NULL
    UNION ALL SELECT dimension || '_key', member_id FROM dimension_members
    UNION ALL SELECT 'fact_receipt_line_key', receipt_line_id FROM fact_lines
    UNION ALL SELECT 'fact_receipt_key', receipt_id FROM named_receipts
    UNION ALL SELECT 'fact_daily_plan_channel_key', plan_id FROM fact_daily_plan_channel
), link_values(constraint_name, value) AS (
    SELECT 'fact_receipt_line_' || link, value
    FROM fact_lines UNPIVOT INCLUDE NULLS (value FOR link IN (dish_id, modifier_id, category_id, order_type_id))
    UNION ALL SELECT 'fact_receipt_order_type_id', order_type_id FROM named_receipts
    UNION ALL SELECT 'dim_dish_category_id', category_id FROM dim_dish
    UNION ALL SELECT 'dim_modifier_category_id', category_id FROM dim_modifier
)
SELECT constraint_name, count(*) AS checked_rows, count(*) - count(DISTINCT value) AS violations
FROM key_values GROUP BY 1
UNION ALL
SELECT constraint_name, count(*), count(value) FILTER (value NOT IN (SELECT member_id FROM dimension_members))
FROM link_values GROUP BY 1
UNION ALL
SELECT 'line_date_filled', count(*), count(*) - count(accounting_date) FROM staged_lines WHERE NOT exclude_from_marts
