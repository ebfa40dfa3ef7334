-- uses: early_sales_rows, early_plan_rows
WITH early AS (
    WITH raw_receipt_lines AS (FROM early_sales_rows), raw_daily_plan AS (FROM early_plan_rows)
    FROM (${daily_plan_fact})
), served AS (
    SELECT *, 1 AS publication FROM early
    UNION ALL
    SELECT *, 2 FROM (FROM (${daily_plan_fact}) EXCEPT FROM early)
)
SELECT * REPLACE (
        CAST(planned_total_amount AS double) AS planned_total_amount,
        CAST(fact_amount AS double) AS fact_amount,
        CAST(plan_fact_delta AS double) AS plan_fact_delta),
    count(*) OVER (PARTITION BY accounting_date) AS stored_versions
FROM served
QUALIFY publication = max(publication) OVER (PARTITION BY accounting_date)
