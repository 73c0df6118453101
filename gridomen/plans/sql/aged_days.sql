-- The daily matrix with each file's evaluation date, and each day's distance from it.
SELECT
    *,
    src_file AS batch,
    lv AS dev_name,
    max(event_day) OVER (PARTITION BY src_file) - 1 AS eval_date,
    eval_date - event_day AS age
FROM $prepare_daily_features
