-- uses: described_lines
SELECT source_sheet, previous + 1 AS gap_start, receipt_number - 1 AS gap_end,
    receipt_number - previous - 1 AS missing_count
FROM (
    SELECT *, lag(receipt_number) OVER (PARTITION BY source_sheet ORDER BY receipt_number) AS previous
    FROM described_lines
    WHERE receipt_number > 0 AND receipt_number <> 900
)
WHERE receipt_number - previous > 1
