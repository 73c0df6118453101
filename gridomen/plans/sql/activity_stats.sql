WITH weeks AS (FROM $file_weeks)
SELECT
    batch AS src_file,
    eval_date,
    median(total) AS median_total,
    avg(total) AS mean_total,
    count(*) FILTER (within_bounds) AS scored,
    count(*) FILTER (NOT within_bounds AND total < judged.median_total / 3) AS too_quiet,
    count(*) FILTER (NOT within_bounds AND total > judged.mean_total * 3) AS too_busy
FROM $bounded_totals AS judged
GROUP BY batch, eval_date
