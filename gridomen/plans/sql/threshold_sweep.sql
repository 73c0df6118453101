WITH scores AS (FROM $judged_scores)
SELECT
    threshold_pct::INT AS threshold_pct,
    count(p_outage) AS flagged,
    count(*) FILTER (fails) AS hits,
    failed - hits AS missed,
    hits / nullif(flagged, 0) AS hit_rate,
    hits / nullif(failed, 0) AS recall
FROM (
    SELECT unnest(range(50, 100)) AS threshold_pct, count(*) FILTER (fails) AS failed FROM scores
)
LEFT JOIN scores ON p_outage > threshold_pct / 100
GROUP BY threshold_pct, failed
