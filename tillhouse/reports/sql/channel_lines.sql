-- uses: fact_lines
-- Fact lines with the plan channel of their order type.
SELECT l.*, coalesce(c.plan_channel, 'unmapped') AS plan_channel
FROM fact_lines AS l
LEFT JOIN order_type_channels AS c ON c.order_type_name = nullif(l.order_type_name, '')
