-- The features before each LV outage of unknown cause.
WITH aged AS (
    SELECT
        matrix.*,
        outage_date AS batch,
        substation AS dev_name,
        outage_date - 1 AS eval_date,
        outage_date - 1 - event_day AS age
    FROM (SELECT DISTINCT substation, outage_date FROM $classify_outages WHERE target = 'Unknown')
    JOIN $meters_per_substation USING (substation)
    JOIN $prepare_daily_features AS matrix ON lv = substation
    WHERE on_lv AND NOT on_mv AND age <= 6
)
SELECT dev_name AS substation, batch AS outage_date, COLUMNS('__d7') FROM $lookback_sums
