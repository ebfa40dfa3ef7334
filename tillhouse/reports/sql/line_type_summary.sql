-- uses: fact_lines
SELECT line_item_type, count(*) AS lines, CAST(sum(net_amount) AS decimal(24, 4)) AS amount FROM fact_lines GROUP BY ALL
