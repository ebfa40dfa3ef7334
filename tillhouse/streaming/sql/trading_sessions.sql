-- uses: described_lines
WITH paused AS (
    SELECT *, closed_at > lag(closed_at) OVER (PARTITION BY restaurant ORDER BY closed_at) + INTERVAL 4 HOUR
        AS follows_pause
    FROM described_lines
    WHERE closed_at IS NOT NULL
)
SELECT restaurant, min(closed_at) AS session_start, max(closed_at) AS session_end, count(*) AS line_count,
    CAST(sum(net_amount) AS decimal(24, 4)) AS net_amount,
    min(accounting_date) AS first_accounting_date, max(accounting_date) AS last_accounting_date
FROM (SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY restaurant ORDER BY closed_at) AS stretch
    FROM paused)
GROUP BY restaurant, stretch
