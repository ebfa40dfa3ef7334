SELECT dimension, member_id, member_name, category_id, bool_and(is_resent) AS is_new
FROM (
    SELECT *, false AS is_resent FROM (${dimension_members})
    UNION ALL
    SELECT *, true FROM (WITH raw_receipt_lines AS (FROM resent_receipt_lines) FROM (${dimension_members}))
)
GROUP BY ALL
