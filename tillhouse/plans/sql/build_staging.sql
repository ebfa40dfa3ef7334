-- uses: type_sales_lines, staged_lines
SELECT receipt_line_id, receipt_nk, typed.*,
    line_item_type, is_modifier, accounting_dates_count, exclude_from_marts, dq_issue
FROM type_sales_lines AS typed
JOIN staged_lines USING (source_sheet, source_row_number)
