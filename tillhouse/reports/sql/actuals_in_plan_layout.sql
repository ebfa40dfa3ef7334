-- uses: channel_lines
SELECT period, row_kind, CAST(COLUMNS(* EXCLUDE (period, row_kind)) AS decimal(24, 4)),
    CAST(total_amount - restaurant - banquet_own - banquet_cb - aggregator - pickup - delivery AS decimal(24, 4))
        AS unmapped
FROM (
    SELECT period, if(period = accounting_month, 'totals', 'day') AS row_kind, sum(net_amount) AS total_amount,
        sum(if(plan_channel = 'restaurant', net_amount, 0)) AS restaurant,
        sum(if(plan_channel = 'banquet_own', net_amount, 0)) AS banquet_own,
        sum(if(plan_channel = 'banquet_cb', net_amount, 0)) AS banquet_cb,
        sum(if(plan_channel = 'aggregator', net_amount, 0)) AS aggregator,
        sum(if(plan_channel = 'pickup', net_amount, 0)) AS pickup,
        sum(if(plan_channel = 'delivery', net_amount, 0)) AS delivery
    FROM (SELECT *, unnest([CAST(accounting_date AS varchar), accounting_month]) AS period FROM channel_lines)
    GROUP BY ALL
)
