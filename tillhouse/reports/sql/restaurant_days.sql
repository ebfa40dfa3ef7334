-- uses: fact_lines
-- Money and receipts of each restaurant and date with fact lines.
SELECT restaurant, accounting_date,
    CAST(sum(net_amount) AS decimal(24, 4)) AS net_amount, count(DISTINCT receipt_id) AS receipt_count
FROM fact_lines
GROUP BY ALL
