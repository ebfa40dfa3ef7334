-- uses: check_outcomes
-- The check results without their comments.
SELECT check_name, severity, count(DISTINCT counted_id) FILTER (fails) AS failed_rows FROM check_outcomes GROUP BY ALL
