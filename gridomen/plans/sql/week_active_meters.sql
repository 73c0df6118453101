-- The exact figures behind approx_week_active_meters.
SELECT DISTINCT
    mv,
    event_day,
    count(*) OVER past_week AS events,
    count(DISTINCT meter) OVER past_week AS meters
FROM $counted_rows
WHERE mv IS NOT NULL
WINDOW past_week AS (PARTITION BY mv ORDER BY event_day RANGE INTERVAL 6 DAYS PRECEDING)
