-- uses: named_receipts
SELECT *, receipt_count / sum(receipt_count) OVER (PARTITION BY order_type_name, weekday) AS receipt_share
FROM (
    SELECT order_type_name, CAST(isodow(accounting_date) AS integer) AS weekday,
        CAST(hour(opened_at) AS integer) AS opening_hour, count(*) AS receipt_count,
        CAST(sum(guest_qty) AS decimal(24, 4)) AS guest_qty, CAST(sum(total_net_amount) AS decimal(24, 4)) AS net_amount
    FROM named_receipts
    WHERE opened_at IS NOT NULL AND closed_at IS NOT NULL
    GROUP BY ALL
)
