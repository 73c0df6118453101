WITH aged AS (
    SELECT
        *,
        src_file AS batch,
        meter AS dev_name,
        max(event_day) OVER (PARTITION BY src_file) - 1 AS eval_date,
        eval_date - event_day AS age
    FROM $feature_events
)
SELECT batch AS src_file, dev_name, eval_date, COLUMNS('__d7')::BIGINT FROM $active_weeks
