WITH weeks AS (FROM $file_weeks),
known AS (FROM $lv_meters),
heard AS (SELECT DISTINCT src_file, lv FROM $daily_event_counts),
owed AS (
    FROM heard UNION SELECT unnest((SELECT list(DISTINCT src_file) FROM heard)), lv FROM known
)
SELECT
    src_file,
    lv,
    CASE
        WHEN meters IS NULL THEN 'unknown'
        WHEN total IS NULL THEN 'silent'
        WHEN within_bounds THEN 'scored'
        WHEN total < median_total / 3 THEN 'too_quiet'
        ELSE 'too_busy'
    END AS status,
    if(meters IS NULL, NULL, coalesce(total, 0)) AS total
FROM owed
LEFT JOIN known USING (lv)
LEFT JOIN $bounded_totals ON batch = src_file AND dev_name = lv
