-- The daily matrix rows of each labelled LV, with their distance from the eve of the outage.
SELECT
    matrix.*,
    0 AS batch,
    substation AS dev_name,
    outage_date - 1 AS eval_date,
    outage_date - 1 - event_day AS age
FROM $prepare_labels JOIN $prepare_daily_features AS matrix USING (lv)
