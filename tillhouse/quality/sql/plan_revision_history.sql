-- uses: typed_plan
SELECT accounting_date, CAST(row_number() OVER versions AS integer) AS revision, source_row_number,
    planned_total_amount,
    CAST(planned_total_amount - lag(planned_total_amount) OVER versions AS decimal(24, 4)) AS total_change,
    loaded_at AS valid_from, lead(loaded_at) OVER versions AS valid_to, valid_to IS NULL AS is_current
FROM typed_plan
WHERE accounting_date IS NOT NULL
WINDOW versions AS (PARTITION BY accounting_date ORDER BY loaded_at, source_row_number)
