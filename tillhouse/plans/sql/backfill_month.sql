-- uses: merge_resent_lines
SELECT accounting_date, count(*) AS line_count, count(DISTINCT receipt_id) AS receipt_count,
    CAST(sum(net_amount) AS decimal(24, 4)) AS net_amount, accounting_month = '2026-02' AS is_backfilled
FROM (
    FROM (${fact_lines}) WHERE accounting_month <> '2026-02'
    UNION ALL
    FROM (WITH raw_receipt_lines AS (FROM merge_resent_lines) FROM (${fact_lines})) WHERE accounting_month = '2026-02'
)
GROUP BY accounting_date, accounting_month
