WITH moves AS (
    SELECT *, (lv, mv) IS DISTINCT FROM
        lag((lv, mv)) OVER (PARTITION BY meter ORDER BY event_ts, src_seq) AS moved
    FROM $stage_meter_log
    WHERE meter IS NOT NULL AND lv IS NOT NULL AND mv IS NOT NULL AND event_ts IS NOT NULL
), numbered AS (
    SELECT *, count_if(moved) OVER (PARTITION BY meter ORDER BY event_ts, src_seq) AS run_no
    FROM moves
)
SELECT
    meter,
    run_no::BIGINT AS run_no,
    lv,
    mv,
    min(event_ts) AS valid_from,
    lead(min(event_ts)) OVER (PARTITION BY meter ORDER BY run_no) AS valid_to,
    count(*) AS log_rows
FROM numbered
GROUP BY meter, run_no, lv, mv
