-- uses: merge_resent_lines
-- The newest version of each sheet row, unless a notice that is at least as new takes it back.
SELECT * FROM merge_resent_lines AS newest
ANTI JOIN withdrawn_receipt_lines AS notice
    ON notice.source_sheet = newest.source_sheet AND notice.source_row_number = newest.source_row_number
    AND notice.loaded_at >= newest.loaded_at
