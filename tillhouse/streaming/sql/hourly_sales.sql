-- uses: described_lines
SELECT restaurant, date_trunc('hour', closed_at) AS window_start, window_start + INTERVAL 1 HOUR AS window_end,
    count(*) AS line_count, CAST(sum(net_amount) AS decimal(24, 4)) AS net_amount,
    count(DISTINCT receipt_nk) AS receipt_count
FROM described_lines
WHERE closed_at IS NOT NULL
GROUP BY restaurant, window_start
