-- The raw sales rows that had arrived by the first publication.
SELECT * FROM main.raw_receipt_lines WHERE loaded_at < TIMESTAMPTZ '2026-02-01 00:00:00+00'
