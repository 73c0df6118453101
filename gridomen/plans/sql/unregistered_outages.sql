WITH placed AS (FROM $build_topology),
entries AS (
    SELECT replace(substation, ' ', '') AS substation, outage_ts::DATE AS outage_date FROM $read_outage_registers
)
SELECT *
FROM (
    SELECT lv, event_day, count(DISTINCT meter) AS meters_hit
    FROM $feature_events
    WHERE power_cycle = 1
    GROUP BY lv, event_day
) AS lost
JOIN (SELECT lv, count(DISTINCT meter) AS meters FROM $meter_first_parent GROUP BY lv) USING (lv)
WHERE 2 * meters_hit >= meters
    AND NOT EXISTS (FROM entries WHERE outage_date = event_day AND substation = lost.lv)
    AND NOT EXISTS (
        FROM entries JOIN placed ON substation = mv
        WHERE outage_date = event_day AND placed.lv = lost.lv
    )
