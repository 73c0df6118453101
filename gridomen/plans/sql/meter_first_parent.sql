SELECT
    src_file,
    meter,
    first(lv ORDER BY src_seq) FILTER (lv IS NOT NULL) AS lv,
    first(mv ORDER BY src_seq) FILTER (mv IS NOT NULL) AS mv
FROM $stage_meter_log
WHERE meter IS NOT NULL
GROUP BY src_file, meter
