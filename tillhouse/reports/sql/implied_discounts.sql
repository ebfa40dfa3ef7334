-- uses: usual_prices
SELECT restaurant, accounting_month, count(*) AS line_count, CAST(sum(l.net_amount) AS decimal(24, 4)) AS net_amount,
    count(*) FILTER (unit_price < usual_price) AS discounted_lines,
    CAST(sum(if(unit_price < usual_price, CAST(usual_price AS decimal(24, 2)) * dish_qty - l.net_amount, 0))
         AS decimal(30, 6)) AS discount_amount,
    CAST(discount_amount AS double) / (sum(l.net_amount) + discount_amount) AS discount_rate
FROM priced_lines AS l
JOIN usual_prices USING (dish_id, accounting_date)
GROUP BY restaurant, accounting_month
