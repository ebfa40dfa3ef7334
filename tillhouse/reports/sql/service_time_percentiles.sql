-- uses: named_receipts
SELECT accounting_month, order_type_name, count(*) AS receipt_count, avg(minutes) AS mean_minutes,
    quantile_cont(minutes, 0.5) AS p50_minutes, quantile_cont(minutes, 0.9) AS p90_minutes,
    quantile_cont(minutes, 0.99) AS p99_minutes, max(minutes) AS max_minutes
FROM (SELECT *, (epoch_us(closed_at) - epoch_us(opened_at)) / 60000000 AS minutes FROM named_receipts)
WHERE minutes >= 0
GROUP BY ALL
