-- uses: typed_plan
WITH listed AS (
    SELECT *, if(accounting_date IS NULL, 'totals', 'day') AS row_kind,
        count(*) FILTER (accounting_date IS NULL) OVER (ORDER BY source_row_number DESC) AS section
    FROM typed_plan
    WHERE accounting_date IS NOT NULL OR regexp_full_match(trim(date_text, ' '), '\D+')
)
SELECT source_row_number, row_kind, planned_total_amount AS stated_total,
    CAST(if(row_kind = 'day', channel_sum,
            coalesce(sum(planned_total_amount) FILTER (row_kind = 'day') OVER (PARTITION BY section), 0))
         AS decimal(24, 4)) AS computed_total,
    CAST(stated_total - computed_total AS decimal(24, 4)) AS difference,
    coalesce(abs(difference) <= 0.01, false) AS is_consistent
FROM listed
