SELECT
    src_file,
    eval_date,
    count(*) AS scored,
    count(*) FILTER (fails) AS failed,
    count(warned) AS flagged,
    count(warned) FILTER (fails) AS hits,
    hits / nullif(flagged, 0) AS hit_rate,
    hits / nullif(failed, 0) AS recall
FROM $judged_scores
LEFT JOIN (SELECT src_file, dev_name, true AS warned FROM $predict_outages)
    USING (src_file, dev_name)
GROUP BY src_file, eval_date
