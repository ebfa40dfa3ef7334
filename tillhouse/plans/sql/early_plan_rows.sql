-- The raw plan rows that had arrived by the first publication.
SELECT * FROM main.raw_daily_plan WHERE loaded_at < TIMESTAMPTZ '2026-02-01 00:00:00+00'
