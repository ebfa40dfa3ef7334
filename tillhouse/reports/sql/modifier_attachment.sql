-- uses: fact_lines
WITH dishes AS (
    SELECT *, count(*) OVER (PARTITION BY dish_id) AS dish_lines
    FROM fact_lines WHERE dish_qty > 0 AND dish_id IS NOT NULL
)
SELECT coalesce(d.dish_id, 'none') AS dish_id, m.modifier_id, count(*) AS modifier_lines,
    CAST(sum(m.net_amount) AS decimal(24, 4)) AS modifier_amount, count(DISTINCT d.receipt_line_id) AS parent_lines,
    parent_lines / max(d.dish_lines) AS attach_rate
FROM (FROM fact_lines WHERE dish_qty > 0 AND modifier_id IS NOT NULL) AS m
ASOF LEFT JOIN dishes AS d
    ON d.receipt_id = m.receipt_id AND d.source_sheet = m.source_sheet AND d.accounting_date = m.accounting_date
    AND d.source_row_number < m.source_row_number
GROUP BY d.dish_id, m.modifier_id
