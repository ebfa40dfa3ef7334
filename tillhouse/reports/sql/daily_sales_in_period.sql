-- uses: fact_lines
SELECT accounting_date, CAST(sum(net_amount) AS decimal(24, 4)) AS fact_amount,
    count(DISTINCT receipt_id) AS receipt_count, count(*) AS line_count, max(guest_qty) AS max_guest_qty
FROM fact_lines
WHERE accounting_month = '2026-02'
GROUP BY ALL
