-- uses: fact_lines
SELECT order_type_name, count(*) AS line_count, CAST(sum(net_amount) AS decimal(24, 4)) AS net_amount,
    max(accounting_date) AS last_date,
    (SELECT if(count(DISTINCT plan_channel) = 1, any_value(plan_channel), NULL)
     FROM order_type_channels AS c WHERE upper(c.order_type_name) = upper(l.order_type_name)) AS suggested_channel
FROM fact_lines AS l
WHERE order_type_name = '' OR order_type_name NOT IN (SELECT order_type_name FROM order_type_channels)
GROUP BY order_type_name
