-- uses: check_outcomes
SELECT source_sheet, check_name, severity,
    count(DISTINCT counted_id) FILTER (fails) AS failed_rows,
    count(DISTINCT counted_id) AS checked_rows,
    failed_rows / checked_rows AS failure_rate
FROM check_outcomes
GROUP BY source_sheet, check_name, severity
