-- uses: restaurant_calendar
SELECT restaurant, accounting_date, net_amount, CAST(usual AS double) AS usual_amount,
    CASE WHEN coalesce(usual, 0) <= 0 THEN 'unknown' WHEN net_amount > 2 * usual THEN 'high'
         WHEN 2 * net_amount < usual THEN 'low' ELSE 'normal' END AS verdict
FROM (
    SELECT d.*, CASE WHEN count(p.net_amount) >= 4 THEN median(CAST(p.net_amount AS decimal(30, 6))) END AS usual
    FROM restaurant_calendar AS d
    LEFT JOIN restaurant_calendar AS p
        ON p.restaurant = d.restaurant AND isodow(p.accounting_date) = isodow(d.accounting_date)
        AND p.accounting_date BETWEEN d.accounting_date - 56 AND d.accounting_date - 7
    GROUP BY d.restaurant, d.accounting_date, d.net_amount
)
