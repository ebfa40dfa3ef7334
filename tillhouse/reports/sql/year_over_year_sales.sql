-- uses: restaurant_days
SELECT d.*, d.accounting_date - 364 AS prior_date, p.net_amount AS prior_net_amount,
    p.receipt_count AS prior_receipt_count,
    CAST(d.net_amount AS double) / nullif(p.net_amount, 0) AS amount_ratio,
    d.receipt_count / p.receipt_count AS receipt_ratio
FROM restaurant_days AS d
LEFT JOIN restaurant_days AS p ON p.restaurant = d.restaurant AND p.accounting_date = d.accounting_date - 364
