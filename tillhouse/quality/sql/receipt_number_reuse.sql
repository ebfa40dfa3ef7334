-- uses: described_lines
SELECT receipt_number, count(*) AS receipt_count, min(opened_at) AS first_opened_at, max(opened_at) AS last_opened_at,
    min(gap) // 1000000 AS min_gap_seconds
FROM (
    SELECT *, epoch_us(opened_at) - epoch_us(lag(opened_at) OVER (PARTITION BY receipt_number ORDER BY opened_at))
        AS gap
    FROM (SELECT DISTINCT receipt_nk, receipt_number, opened_at FROM described_lines WHERE receipt_number IS NOT NULL)
)
GROUP BY receipt_number
HAVING count(*) > 1
