WITH weeks AS (
    SELECT 0 AS batch, * FROM $rolling_week_features
    WHERE eval_date = (SELECT max(event_day) - 1 FROM $prepare_daily_features)
)
SELECT * EXCLUDE (batch) FROM $outcomes
