-- uses: staged_lines
-- One row per staged line and check, saying whether the line fails it.
SELECT source_sheet, source_row_number, loaded_at, check_name, severity, coalesce(fails, false) AS fails,
    if(check_name = 'multi_accounting_date_receipts', receipt_nk, receipt_line_id) AS counted_id
FROM staged_lines, LATERAL (VALUES
    ('closed_before_opened', 'error', opened_at > closed_at),
    ('opened_hour_mismatch', 'error', opened_hour <> hour(opened_at)),
    ('closed_hour_mismatch', 'error', closed_hour <> hour(closed_at)),
    ('sales_rows_outside_expected_month', 'warning', year(accounting_date) <> source_year
        OR month(accounting_date)
            <> coalesce(try_cast(regexp_extract(source_sheet, '(\d\d) \d{4}\z', 1) AS integer), 2)),
    ('multi_accounting_date_receipts', 'warning', accounting_dates_count > 1),
    ('modifier_lines_in_dish_source_field', 'warning', is_modifier),
    ('negative_amount_rows', 'info', net_amount < 0),
    ('classified_non_dish_line_items', 'info', line_item_type <> 'dish'),
    ('excluded_zero_versions', 'info', exclude_from_marts)
) AS checks(check_name, severity, fails)
