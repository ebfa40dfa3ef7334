-- uses: merge_resent_lines
SELECT coalesce(b.receipt_id, a.receipt_id) AS receipt_id,
    CASE WHEN b.receipt_id IS NULL THEN 'insert' WHEN a.receipt_id IS NULL THEN 'delete' ELSE 'update' END
        AS change_type,
    b.accounting_date AS old_accounting_date, a.accounting_date AS new_accounting_date,
    b.total_net_amount AS old_total_net_amount, a.total_net_amount AS new_total_net_amount,
    b.line_count AS old_line_count, a.line_count AS new_line_count
FROM (${fact_receipt}) AS b
FULL JOIN (WITH raw_receipt_lines AS (FROM merge_resent_lines) FROM (${fact_receipt})) AS a
    ON a.receipt_id = b.receipt_id
WHERE a IS DISTINCT FROM b
