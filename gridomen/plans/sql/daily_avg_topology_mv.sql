SELECT *, events / meters AS average
FROM (
    SELECT src_file, mv, event_day, code, count(*) AS events
    FROM $counted_rows
    WHERE mv IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN $mv_meters USING (mv)
