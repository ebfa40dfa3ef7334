-- uses: restaurant_days
-- Every day from a restaurant's first to its last sale, with that day's money.
SELECT restaurant, accounting_date, coalesce(net_amount, 0) AS net_amount
FROM (
    SELECT restaurant,
        CAST(unnest(generate_series(min(accounting_date), max(accounting_date), INTERVAL 1 DAY)) AS date)
            AS accounting_date
    FROM restaurant_days GROUP BY restaurant
)
LEFT JOIN restaurant_days USING (restaurant, accounting_date)
