WITH weeks AS (FROM $file_weeks)
SELECT * EXCLUDE (within_bounds) RENAME (batch AS src_file) FROM $bounded_totals WHERE within_bounds
