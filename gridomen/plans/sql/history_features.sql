WITH aged AS (FROM $aged_days)
SELECT * RENAME (batch AS src_file) FROM $active_weeks
