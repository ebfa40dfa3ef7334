-- uses: described_lines
SELECT source_sheet, source_row_number, receipt_line_id, receipt_nk, receipt_id FROM described_lines
