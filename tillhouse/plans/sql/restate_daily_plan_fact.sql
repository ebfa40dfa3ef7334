-- uses: merge_resent_lines
SELECT a.*, b.fact_amount AS previous_fact_amount, b.receipt_count AS previous_receipt_count,
    a.fact_amount IS DISTINCT FROM b.fact_amount OR a.receipt_count IS DISTINCT FROM b.receipt_count AS is_restated
FROM (WITH raw_receipt_lines AS (FROM merge_resent_lines) FROM (${daily_plan_fact})) AS a
LEFT JOIN (${daily_plan_fact}) AS b ON a.accounting_date = b.accounting_date
