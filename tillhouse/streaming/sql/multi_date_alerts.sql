-- uses: described_lines
SELECT receipt_id, min(accounting_date) AS first_date, max(accounting_date) AS last_date,
    CAST(count(DISTINCT accounting_date) AS integer) AS accounting_dates_count
FROM described_lines
GROUP BY receipt_id
HAVING first_date < last_date
