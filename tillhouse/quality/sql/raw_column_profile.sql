WITH cell_texts AS (
    SELECT column_name, value, count(value) OVER (PARTITION BY column_name, value) AS frequency
    FROM raw_receipt_lines UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        COLUMNS(* EXCLUDE (source_sheet, source_year, source_row_number, loaded_at))))
)
SELECT column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
    count(*) FILTER (regexp_full_match(value, ' *')) AS blank_count,
    count(*) FILTER (NOT regexp_full_match(value, ' *') AND (value LIKE ' %' OR value LIKE '% ')) AS padded_count,
    count(DISTINCT value) AS distinct_count, CAST(max(length(value)) AS integer) AS max_length,
    first(value ORDER BY frequency DESC, value) AS top_value, nullif(max(frequency), 0) AS top_count
FROM cell_texts
GROUP BY column_name
