WITH aged AS (
    SELECT
        *,
        src_file AS batch,
        mv AS dev_name,
        max(event_day) OVER (PARTITION BY src_file) - 1 AS eval_date,
        eval_date - event_day AS age
    FROM $feature_events
    WHERE mv IS NOT NULL
), weeks AS (
    SELECT batch, dev_name, eval_date, COLUMNS('__d7') / meters
    FROM $active_weeks JOIN $mv_meters ON mv = dev_name
)
SELECT weeks.* RENAME (batch AS src_file), p_outage
FROM weeks JOIN $outcomes USING (batch, dev_name)
WHERE flagged
