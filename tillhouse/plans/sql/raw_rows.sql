-- The raw sales rows, copies counted once.
SELECT DISTINCT * FROM raw_receipt_lines
