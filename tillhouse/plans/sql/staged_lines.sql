-- uses: described_lines
-- Each described line with the sums of its version and the verdict on it.
WITH summed AS (
    SELECT *, sum(exact_amount) OVER same_version AS version_amount, sum(exact_qty) OVER same_version AS version_qty
    FROM described_lines
    WINDOW same_version AS (PARTITION BY receipt_nk, accounting_date)
), judged AS (
    SELECT *,
        CAST(count(DISTINCT accounting_date) OVER same_receipt AS integer) AS accounting_dates_count,
        max(abs(version_amount)) OVER same_receipt > 0 AS has_nonzero_version
    FROM summed
    WINDOW same_receipt AS (PARTITION BY receipt_nk)
)
SELECT *,
    version_amount = 0 AND version_qty = 0 AND has_nonzero_version AND accounting_dates_count > 1 AS exclude_from_marts,
    if(exclude_from_marts, 'multi_accounting_date_zero_version', '') AS dq_issue
FROM judged
