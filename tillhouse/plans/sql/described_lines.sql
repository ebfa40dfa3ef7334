-- uses: raw_rows, parsed_cells
-- The well-formed sales rows with their typed values, line type, keys and dimension ids.
WITH numbers AS (
    SELECT source_sheet, source_row_number,
        CAST(max(moment) FILTER (column_name = 'accounting_date') AS date) AS accounting_date,
        max(whole) FILTER (column_name = 'receipt_number') AS receipt_number,
        max(moment) FILTER (column_name = 'opened_at') AS opened_at,
        CAST(max(whole) FILTER (column_name = 'opened_hour') AS integer) AS opened_hour,
        max(moment) FILTER (column_name = 'closed_at') AS closed_at,
        CAST(max(whole) FILTER (column_name = 'closed_hour') AS integer) AS closed_hour,
        coalesce(max(amount) FILTER (column_name = 'dish_qty'), 0) AS dish_qty,
        coalesce(max(amount) FILTER (column_name = 'guest_qty'), 0) AS guest_qty,
        coalesce(max(amount) FILTER (column_name = 'net_amount'), 0) AS net_amount,
        coalesce(max(exact) FILTER (column_name = 'dish_qty'), 0) AS exact_qty,
        coalesce(max(exact) FILTER (column_name = 'net_amount'), 0) AS exact_amount
    FROM parsed_cells
    WHERE source_table = 'raw_receipt_lines'
    GROUP BY source_sheet, source_row_number
    HAVING NOT bool_or(is_malformed)
), texts AS (
    SELECT source_sheet, source_year, source_row_number, loaded_at,
        coalesce(trim(dish_name, ' '), '') AS dish_name,
        coalesce(trim(category_name, ' '), '') AS category_name,
        coalesce(trim(order_type_name, ' '), '') AS order_type_name
    FROM raw_rows
), category_roles(category, role) AS (
    -- The tills' service and add-on categories.
    VALUES ('НАДБАВКА ЗА ОБСЛУЖИВАНИЕ', 'service_charge'), ('АКЦИИ/ПОДАРКИ', 'promotion'), ('СТАФФ', 'staff'),
           ('МАРКЕТИНГ', 'marketing'), ('МОДИФИКАТОРЫ', 'modifier'), ('ДОПЫ', 'modifier')
)
SELECT * EXCLUDE (category, role),
    split_part(source_sheet, '/', 1) AS restaurant,
    strftime(accounting_date, '%Y-%m') AS accounting_month,
    role IS NOT DISTINCT FROM 'modifier' OR regexp_matches(dish_name, '^[[:space:]]*-') AS is_modifier,
    coalesce(role, if(is_modifier, 'modifier', 'dish')) AS line_item_type,
    left(md5(concat_ws('|', source_year, receipt_number, concat(opened_at))), 16) AS receipt_hash,
    'rnk_' || receipt_hash AS receipt_nk,
    'receipt_' || receipt_hash AS receipt_id,
    'rl_' || left(md5(concat_ws('|', source_sheet, source_row_number, receipt_number, dish_name)), 16)
        AS receipt_line_id,
    'cat_' || left(md5(nullif(category_name, '')), 16) AS category_id,
    'ot_' || left(md5(nullif(order_type_name, '')), 16) AS order_type_id,
    CASE WHEN dish_name <> '' THEN left(md5(concat_ws('|', dish_name, category_id)), 16) END AS item_hash,
    CASE line_item_type WHEN 'dish' THEN 'dish_' || item_hash END AS dish_id,
    CASE line_item_type WHEN 'modifier' THEN 'mod_' || item_hash END AS modifier_id
FROM texts
JOIN numbers USING (source_sheet, source_row_number)
LEFT JOIN category_roles ON category = upper(category_name)
