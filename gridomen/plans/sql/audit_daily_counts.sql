SELECT
    src_file,
    count(*) AS log_rows,
    count(*) - count(meter) AS no_meter,
    count(meter) AS expected,
    coalesce(events, 0)::BIGINT AS actual,
    count(meter) FILTER (lv IS NULL) AS no_lv,
    count(meter) FILTER (lv IS NOT NULL AND event_day IS NULL) AS no_day,
    count(meter) FILTER (lv IS NOT NULL AND event_day IS NOT NULL AND code IS NULL) AS no_code,
    expected = actual AS ok
FROM $stage_meter_log
LEFT JOIN (SELECT src_file, sum(events) AS events FROM $daily_event_counts GROUP BY src_file)
    USING (src_file)
GROUP BY src_file, events
