-- uses: raw_rows
-- Every date, time and number cell of the sales rows and the plan, with its typed value and its verdict.
WITH cell_texts AS (
    SELECT 'raw_receipt_lines' AS source_table, source_sheet, source_row_number, column_name, raw_value
    FROM raw_rows UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (
        accounting_date, receipt_number, opened_at, opened_hour, closed_at, closed_hour, dish_qty, guest_qty,
        net_amount))
    UNION ALL
    SELECT 'raw_daily_plan', '', source_row_number, column_name, raw_value
    FROM raw_daily_plan UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (
        accounting_date, planned_total_amount, restaurant, banquet_own, banquet_cb, aggregator, pickup, delivery,
        avg_check_restaurant, avg_check_delivery, avg_guest_restaurant, avg_guest_delivery, avg_guest_banquet))
), kinds AS (
    SELECT *,
        CASE WHEN column_name = 'accounting_date' THEN 'date'
             WHEN column_name IN ('opened_at', 'closed_at') THEN 'timestamp'
             WHEN column_name IN ('receipt_number', 'opened_hour', 'closed_hour') THEN 'integer'
             ELSE 'decimal' END AS expected_type,
        replace(trim(coalesce(raw_value, ''), ' '), ',', '.') AS bare
    FROM cell_texts
), readings AS (
    SELECT *,
        CASE WHEN raw_value NOT LIKE '0000%' AND regexp_full_match(
                 raw_value, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?)? *')
             THEN try_cast(bare AS timestamp) END AS moment,
        CASE WHEN regexp_full_match(bare, '[+-]?\d+')
             THEN if(column_name = 'receipt_number', try_cast(bare AS bigint), try_cast(bare AS integer)) END AS whole,
        CASE WHEN expected_type = 'decimal' AND regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
             THEN try_cast(bare AS decimal(14, 4)) END AS amount,
        CASE WHEN amount IS NOT NULL THEN try_cast(bare AS decimal(38, 18)) END AS exact
    FROM kinds
)
SELECT *,
    CASE expected_type
        WHEN 'integer' THEN whole IS NULL AND bare <> ''
        WHEN 'decimal' THEN amount IS NULL AND bare <> ''
        ELSE moment IS NULL AND regexp_matches(coalesce(raw_value, ''), '^\d{4}-\d\d-\d\d')
    END AS is_malformed
FROM readings
