-- uses: staged_lines, fact_lines, daily_plan_fact
SELECT stage, stage_order, if(stage = 'staging', 1, 2) AS finished_in_attempt, row_count,
    CAST(amount AS double) AS amount
FROM (
    SELECT 'staging', 1, count(*), sum(net_amount) FROM staged_lines
    UNION ALL SELECT 'star_schema', 2, count(*), sum(net_amount) FROM fact_lines
    UNION ALL SELECT 'quality_checks', 3, 9, NULL
    UNION ALL SELECT 'mart', 4, count(*), sum(fact_amount) FROM daily_plan_fact
    UNION ALL SELECT 'publish', 5, count(*), sum(fact_amount) FROM daily_plan_fact
) AS stages(stage, stage_order, row_count, amount)
