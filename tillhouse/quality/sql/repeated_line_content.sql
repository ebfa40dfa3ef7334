-- uses: described_lines
SELECT source_sheet, min(source_row_number) AS first_row_number, max(source_row_number) AS last_row_number,
    count(*) AS copies, receipt_nk, accounting_date, dish_name, net_amount,
    CAST(sum(net_amount) - net_amount AS decimal(24, 4)) AS surplus_amount
FROM described_lines
GROUP BY source_sheet, receipt_nk, accounting_date, opened_hour, closed_at, closed_hour,
    dish_name, category_name, order_type_name, dish_qty, guest_qty, net_amount
HAVING count(*) > 1
