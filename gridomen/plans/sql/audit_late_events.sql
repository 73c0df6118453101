WITH sent AS (
    SELECT DISTINCT src_file, meter, event_ts, event_day, code
    FROM $stage_meter_log
    WHERE meter IS NOT NULL AND lv IS NOT NULL AND event_day IS NOT NULL AND code IS NOT NULL
),
scored AS (SELECT src_file, max(event_day) - 1 AS eval_date FROM sent GROUP BY src_file)
SELECT
    scored.src_file,
    eval_date,
    count(*) FILTER (sent.src_file = scored.src_file) AS seen,
    count(DISTINCT (meter, event_ts, code)) FILTER (meter IS NOT NULL) - seen AS missed,
    missed / nullif(seen + missed, 0) AS missed_share
FROM scored LEFT JOIN sent ON event_day BETWEEN eval_date - 6 AND eval_date
GROUP BY scored.src_file, eval_date
