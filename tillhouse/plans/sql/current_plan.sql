-- uses: typed_plan
-- The winning plan row of each date.
SELECT * FROM typed_plan
WHERE accounting_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY accounting_date ORDER BY loaded_at DESC, source_row_number DESC) = 1
