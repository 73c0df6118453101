SELECT src_file, lv, event_day, code, count(*) AS events
FROM $counted_rows
WHERE lv IS NOT NULL
GROUP BY ALL
