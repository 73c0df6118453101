SELECT
    *,
    round_even(10000 * missing_before / log_rows, 0) / 100 AS pct_before,
    round_even(10000 * missing_after / log_rows, 0) / 100 AS pct_after
FROM (
    SELECT
        src_file,
        count(*) AS log_rows,
        count(*) FILTER (ts IS NULL OR ts = '') AS missing_before,
        count(*) FILTER (event_ts IS NULL) AS missing_after
    FROM meter_log JOIN $stage_meter_log USING (src_seq, src_file)
    GROUP BY src_file
)
