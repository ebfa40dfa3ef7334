-- uses: merge_resent_lines, raw_rows
WITH new_cells AS (
    FROM (SELECT * EXCLUDE (origin) FROM merge_resent_lines WHERE origin = 'updated')
    UNPIVOT INCLUDE NULLS (new_value FOR column_name IN (
        COLUMNS(* EXCLUDE (source_sheet, source_year, source_row_number, loaded_at))))
), old_cells AS (
    FROM raw_rows
    UNPIVOT INCLUDE NULLS (old_value FOR column_name IN (
        COLUMNS(* EXCLUDE (source_sheet, source_year, source_row_number, loaded_at))))
)
SELECT source_sheet, source_row_number, column_name, old_value, new_value, new_cells.loaded_at AS resent_at
FROM new_cells
JOIN old_cells USING (source_sheet, source_row_number, column_name)
WHERE old_value IS DISTINCT FROM new_value
