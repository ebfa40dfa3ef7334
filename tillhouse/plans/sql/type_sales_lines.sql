-- uses: described_lines
SELECT source_sheet, source_year, source_row_number, accounting_date, receipt_number, opened_at, opened_hour,
    closed_at, closed_hour, dish_name, category_name, order_type_name, dish_qty, guest_qty, net_amount
FROM described_lines
