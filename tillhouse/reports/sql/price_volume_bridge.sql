-- uses: priced_lines
WITH roles AS (
    SELECT accounting_month, dish_id, dish_qty, net_amount, false AS is_prior FROM priced_lines
    UNION ALL
    SELECT strftime(accounting_date + INTERVAL 1 YEAR, '%Y-%m'), dish_id, dish_qty, net_amount, true FROM priced_lines
), sums AS (
    SELECT accounting_month, dish_id,
        CASE WHEN bool_and(is_prior) THEN 'dropped' WHEN bool_or(is_prior) THEN 'kept' ELSE 'new' END AS status,
        CAST(sum(if(is_prior, 0, dish_qty)) AS decimal(24, 4)) AS qty,
        CAST(sum(if(is_prior, 0, net_amount)) AS decimal(24, 4)) AS amount,
        CAST(sum(if(is_prior, dish_qty, 0)) AS decimal(24, 4)) AS prior_qty,
        CAST(sum(if(is_prior, net_amount, 0)) AS decimal(24, 4)) AS prior_amount
    FROM roles
    WHERE accounting_month IN (SELECT accounting_month FROM roles GROUP BY 1 HAVING count(DISTINCT is_prior) = 2)
    GROUP BY accounting_month, dish_id
), in_whole_units AS (
    SELECT *, CAST((qty - prior_qty) * 10000 AS hugeint) * CAST(prior_amount * 10000 AS hugeint) AS dividend,
        CAST(prior_qty * 10000 AS hugeint) AS divisor
    FROM sums
)
SELECT * EXCLUDE (dividend, divisor),
    CAST(CASE status WHEN 'kept' THEN sign(dividend) * ((2 * abs(dividend) + divisor) // (2 * divisor)) * 0.0001
                     ELSE amount - prior_amount END AS decimal(24, 4)) AS volume_effect,
    CAST(amount - prior_amount - volume_effect AS decimal(24, 4)) AS price_effect
FROM in_whole_units
