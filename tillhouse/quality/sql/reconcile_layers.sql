-- uses: staged_lines
WITH delivered AS (
    SELECT source_sheet, source_row_number, count(*) AS copies FROM raw_receipt_lines GROUP BY ALL
), fates AS (
    SELECT source_sheet, copies, net_amount,
        CASE WHEN receipt_line_id IS NULL THEN 'malformed' WHEN exclude_from_marts THEN 'excluded'
             WHEN accounting_date IS NULL THEN 'undated' ELSE 'fact' END AS fate
    FROM delivered LEFT JOIN staged_lines USING (source_sheet, source_row_number)
)
SELECT source_sheet,
    CAST(sum(copies) AS bigint) AS raw_rows,
    CAST(sum(copies - 1) AS bigint) AS repeated_rows,
    count(*) FILTER (fate = 'malformed') AS malformed_rows,
    count(*) FILTER (fate = 'excluded') AS excluded_rows,
    count(*) FILTER (fate = 'undated') AS undated_rows,
    count(*) FILTER (fate = 'fact') AS fact_rows,
    CAST(coalesce(sum(net_amount), 0) AS decimal(24, 4)) AS staged_amount,
    CAST(sum(if(fate = 'excluded', net_amount, 0)) AS decimal(24, 4)) AS excluded_amount,
    CAST(sum(if(fate = 'undated', net_amount, 0)) AS decimal(24, 4)) AS undated_amount,
    CAST(sum(if(fate = 'fact', net_amount, 0)) AS decimal(24, 4)) AS fact_amount
FROM fates
GROUP BY source_sheet
