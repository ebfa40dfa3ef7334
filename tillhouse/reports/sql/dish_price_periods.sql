-- uses: usual_prices
SELECT dish_id, min(accounting_date) AS first_date, max(accounting_date) AS last_date, usual_price,
    count(*) AS selling_days,
    lead(min(accounting_date)) OVER (PARTITION BY dish_id ORDER BY min(accounting_date)) AS next_change_date
FROM (
    SELECT *, row_number() OVER (PARTITION BY dish_id ORDER BY accounting_date)
        - row_number() OVER (PARTITION BY dish_id, usual_price ORDER BY accounting_date) AS run
    FROM usual_prices
)
GROUP BY dish_id, usual_price, run
