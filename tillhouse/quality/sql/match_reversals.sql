-- uses: fact_lines
WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY receipt_id, source_sheet, accounting_date, dish_name, net_amount, dish_qty
        ORDER BY source_row_number) AS turn
    FROM fact_lines
)
SELECT n.receipt_line_id, n.receipt_id, n.accounting_date, n.net_amount, p.receipt_line_id AS reversed_line_id,
    CASE WHEN p.turn IS NOT NULL THEN 'reversal' WHEN n.dish_qty = 0 THEN 'adjustment' ELSE 'unmatched' END AS kind
FROM numbered AS n
LEFT JOIN numbered AS p
    ON p.receipt_id = n.receipt_id AND p.source_sheet = n.source_sheet AND p.accounting_date = n.accounting_date
    AND p.dish_name = n.dish_name AND p.net_amount = -n.net_amount AND p.dish_qty = -n.dish_qty AND p.turn = n.turn
WHERE n.net_amount < 0
