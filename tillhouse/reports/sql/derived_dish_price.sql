-- uses: priced_lines
SELECT dish_id, accounting_month, dish_name, count(*) AS line_count,
    CAST(sum(net_amount) AS double) / sum(dish_qty) AS avg_price,
    min(price) AS min_price, median(price) AS median_price, max(price) AS max_price
FROM (SELECT *, CAST(net_amount AS double) / dish_qty AS price FROM priced_lines)
GROUP BY ALL
