-- The exact figures behind approx_meters_per_substation.
SELECT dev_level, dev_name, count(*) AS log_rows, count(DISTINCT meter) AS meters
FROM (UNPIVOT $stage_meter_log ON lv, mv INTO NAME dev_level VALUE dev_name)
WHERE meter IS NOT NULL
GROUP BY dev_level, dev_name
