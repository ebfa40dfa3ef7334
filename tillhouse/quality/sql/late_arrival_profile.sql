-- uses: described_lines
SELECT restaurant, accounting_month,
    CASE WHEN delay < 0 THEN 'early' WHEN delay < 2 THEN 'on_time' WHEN delay < 8 THEN 'within_week' ELSE 'later' END
        AS delay_class,
    count(*) AS line_count, CAST(sum(net_amount) AS decimal(24, 4)) AS net_amount,
    CAST(max(delay) AS integer) AS max_delay_days,
    count(*) / sum(count(*)) OVER (PARTITION BY restaurant, accounting_month) AS line_share
FROM (SELECT *, CAST(make_timestamp(epoch_us(loaded_at)) AS date) - accounting_date AS delay FROM described_lines)
WHERE accounting_date IS NOT NULL
GROUP BY restaurant, accounting_month, delay_class
