-- The examples that the MV model is fitted on.
WITH aged AS (
    SELECT
        sent.*,
        target AS batch,
        substation AS dev_name,
        outage_date - 1 AS eval_date,
        outage_date - 1 - event_day AS age
    FROM $prepare_labels JOIN $feature_events AS sent USING (mv)
    WHERE age <= 6
)
SELECT dev_name, eval_date, batch AS target, COLUMNS('__d7') / meters
FROM $lookback_sums JOIN $mv_meters ON mv = dev_name
