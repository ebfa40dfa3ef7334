-- uses: channel_lines, fact_daily_plan_channel
WITH entries AS (
    SELECT accounting_date, plan_channel, net_amount, receipt_id FROM channel_lines
    UNION ALL BY NAME
    SELECT accounting_date, plan_channel, planned_amount AS planned FROM fact_daily_plan_channel
)
SELECT accounting_date, plan_channel,
    CAST(sum(planned) AS decimal(24, 4)) AS planned_amount,
    CAST(sum(net_amount) AS decimal(24, 4)) AS fact_amount,
    CAST(sum(net_amount) - sum(planned) AS decimal(24, 4)) AS plan_fact_delta,
    CAST(sum(net_amount) AS double) / nullif(sum(planned), 0) AS plan_completion_rate,
    nullif(count(DISTINCT receipt_id), 0) AS receipt_count
FROM entries
GROUP BY accounting_date, plan_channel
