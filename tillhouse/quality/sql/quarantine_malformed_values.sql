-- uses: parsed_cells
SELECT source_table, source_sheet, source_row_number, column_name, raw_value, expected_type
FROM parsed_cells
WHERE is_malformed AND NOT starts_with(column_name, 'avg_')
