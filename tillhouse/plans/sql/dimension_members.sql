-- uses: dim_order_type, dim_category, dim_dish, dim_modifier
-- The members of all four dimensions in one list.
SELECT 'dim_dish' AS dimension, dish_id AS member_id, dish_name AS member_name, category_id FROM dim_dish
UNION ALL SELECT 'dim_modifier', * FROM dim_modifier
UNION ALL SELECT 'dim_category', *, NULL FROM dim_category
UNION ALL SELECT 'dim_order_type', *, NULL FROM dim_order_type
