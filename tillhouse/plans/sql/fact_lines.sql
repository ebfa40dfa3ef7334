-- uses: staged_lines
-- The lines that count as sales, with all their columns.
SELECT * FROM staged_lines WHERE accounting_date IS NOT NULL AND NOT exclude_from_marts
