WITH counted AS (SELECT * FROM $counted_rows WHERE mv IS NOT NULL),
stays AS (
    SELECT
        mv AS home,
        event_day AS since,
        lead(event_day, 1, DATE 'infinity') OVER (PARTITION BY meter ORDER BY event_ts, src_seq)
            AS till
    FROM counted
)
SELECT mv, event_day, events, count(home) AS meters, events / nullif(count(home), 0) AS average
FROM (SELECT mv, event_day, count(*) AS events FROM counted GROUP BY ALL)
LEFT JOIN stays ON home = mv AND since <= event_day AND event_day < till
GROUP BY mv, event_day, events
