-- uses: staged_lines
SELECT DISTINCT receipt_nk, accounting_date,
    CAST(round(version_amount, 4) AS decimal(24, 4)) AS version_amount,
    CAST(round(version_qty, 4) AS decimal(24, 4)) AS version_qty,
    accounting_dates_count, has_nonzero_version, exclude_from_marts
FROM staged_lines
