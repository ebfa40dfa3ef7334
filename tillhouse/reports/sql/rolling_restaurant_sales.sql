-- uses: restaurant_calendar
SELECT d.restaurant, d.accounting_date, d.net_amount,
    CAST(coalesce(sum(l.net_amount) FILTER (d.accounting_date - l.accounting_date < 7), 0) AS decimal(24, 4))
        AS amount_7d,
    CAST(coalesce(sum(l.net_amount), 0) AS decimal(24, 4)) AS amount_28d,
    count(DISTINCT l.receipt_id) AS receipts_28d,
    CAST(amount_28d AS double)
        / least(28, row_number() OVER (PARTITION BY d.restaurant ORDER BY d.accounting_date)) AS avg_daily_28d
FROM restaurant_calendar AS d
LEFT JOIN fact_lines AS l
    ON l.restaurant = d.restaurant AND l.accounting_date BETWEEN d.accounting_date - 27 AND d.accounting_date
GROUP BY d.restaurant, d.accounting_date, d.net_amount
