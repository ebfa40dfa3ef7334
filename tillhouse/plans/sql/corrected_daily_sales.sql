-- uses: standing_rows
-- The mart's sales figures over the corrected rows.
WITH raw_receipt_lines AS (FROM standing_rows)
SELECT accounting_date, fact_amount, receipt_count FROM (${daily_plan_fact}) WHERE receipt_count > 0
