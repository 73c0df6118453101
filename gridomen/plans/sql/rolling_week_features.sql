WITH aged AS (
    SELECT *, 0 AS batch, lv AS dev_name, event_day + age::INT AS eval_date
    FROM (SELECT *, unnest(range(7)) AS age FROM $prepare_daily_features)
    QUALIFY eval_date < max(event_day) OVER ()
)
SELECT * EXCLUDE (batch) FROM $active_weeks
