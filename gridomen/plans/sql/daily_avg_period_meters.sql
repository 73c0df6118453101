SELECT *, events / meters AS average
FROM $daily_event_counts
JOIN (SELECT src_file, lv, count(DISTINCT meter) AS meters FROM $counted_rows GROUP BY ALL)
    USING (src_file, lv)
