-- uses: check_outcomes
WITH arrivals AS (
    SELECT source_sheet, source_row_number, CAST(make_timestamp(epoch_us(loaded_at)) AS date) AS load_date FROM raw_rows
), checks AS (
    SELECT check_name, severity FROM check_outcomes
    WHERE check_name NOT IN ('multi_accounting_date_receipts', 'excluded_zero_versions')
    UNION SELECT 'malformed_rows', 'error'
), failures AS (
    SELECT source_sheet, source_row_number, check_name FROM check_outcomes WHERE fails
    UNION SELECT source_sheet, source_row_number, 'malformed_rows'
    FROM parsed_cells WHERE is_malformed AND source_table = 'raw_receipt_lines'
)
SELECT load_date, check_name, severity, count(failures.check_name) AS failed_rows, count(*) AS received_rows
FROM (SELECT *, unnest((SELECT list(checks) FROM checks), recursive := true) FROM arrivals)
LEFT JOIN failures USING (source_sheet, source_row_number, check_name)
GROUP BY ALL
