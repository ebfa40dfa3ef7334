-- uses: daily_plan_fact
SELECT * REPLACE (
    CAST(planned_total_amount AS double) AS planned_total_amount,
    CAST(fact_amount AS double) AS fact_amount,
    CAST(plan_fact_delta AS double) AS plan_fact_delta)
FROM daily_plan_fact
