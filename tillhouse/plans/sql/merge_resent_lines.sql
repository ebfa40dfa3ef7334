SELECT * EXCLUDE (is_resent),
    CASE WHEN NOT is_resent THEN 'raw' WHEN bool_and(is_resent) OVER same_row THEN 'inserted' ELSE 'updated' END
        AS origin
FROM (
    SELECT *, false AS is_resent FROM main.raw_receipt_lines
    UNION ALL BY NAME
    SELECT *, true AS is_resent FROM resent_receipt_lines
)
WINDOW same_row AS (PARTITION BY source_sheet, source_row_number)
QUALIFY row_number() OVER (same_row ORDER BY loaded_at DESC, is_resent DESC) = 1
