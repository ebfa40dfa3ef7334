-- uses: named_receipts
WITH stays AS (
    FROM named_receipts WHERE closed_at > opened_at
), openings AS (
    SELECT r.receipt_id, r.restaurant, r.opened_at, count(*) AS open_then, sum(o.guest_qty) AS guests_then
    FROM stays AS r
    JOIN stays AS o ON o.restaurant = r.restaurant AND o.opened_at <= r.opened_at AND r.opened_at < o.closed_at
    GROUP BY ALL
)
SELECT restaurant, CAST(opened_at AS date) AS opened_date, count(*) OVER same_day AS opened_count,
    open_then AS peak_open, opened_at AS peak_at, CAST(guests_then AS decimal(24, 4)) AS guests_at_peak
FROM openings
WINDOW same_day AS (PARTITION BY restaurant, CAST(opened_at AS date))
QUALIFY row_number() OVER (same_day ORDER BY open_then DESC, opened_at) = 1
