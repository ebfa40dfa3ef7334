-- uses: daily_plan_fact
SELECT *,
    CAST(mtd_fact AS double) / nullif(mtd_plan, 0) AS mtd_completion_rate,
    CAST(month_plan - least(month_plan, coalesce(mtd_fact, 0)) AS decimal(24, 4)) AS remaining_amount,
    CAST(remaining_amount AS double) / nullif(last_day(accounting_date) - accounting_date, 0) AS required_per_day
FROM (
    SELECT d.accounting_date,
        CAST(sum(m.planned_total_amount) FILTER (m.accounting_date <= d.accounting_date) AS decimal(24, 4)) AS mtd_plan,
        CAST(sum(m.fact_amount) FILTER (m.accounting_date <= d.accounting_date) AS decimal(24, 4)) AS mtd_fact,
        CAST(sum(m.planned_total_amount) AS decimal(24, 4)) AS month_plan
    FROM daily_plan_fact AS d
    JOIN daily_plan_fact AS m ON last_day(m.accounting_date) = last_day(d.accounting_date)
    GROUP BY d.accounting_date
)
