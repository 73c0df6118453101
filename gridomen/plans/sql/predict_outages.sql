WITH weeks AS (FROM $file_weeks)
SELECT
    weeks.* RENAME (batch AS src_file),
    'Outage Expected' AS predicted,
    1 - p_outage AS p_no_outage,
    p_outage
FROM weeks JOIN $outcomes USING (batch, dev_name)
WHERE flagged
