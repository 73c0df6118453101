WITH weeks AS (FROM $file_weeks)
SELECT
    src_file,
    ntile(2) OVER (ORDER BY src_file)::INT AS run_no,
    log_rows,
    eval_date,
    coalesce(scored, 0) AS devices_scored,
    coalesce(warned, 0) AS devices_flagged
FROM (SELECT src_file, count(*) AS log_rows FROM meter_log GROUP BY src_file)
LEFT JOIN (SELECT DISTINCT src_file, eval_date FROM $aged_days) USING (src_file)
LEFT JOIN (
    SELECT batch AS src_file, count(*) AS scored, count(*) FILTER (flagged) AS warned
    FROM $outcomes
    GROUP BY batch
) USING (src_file)
