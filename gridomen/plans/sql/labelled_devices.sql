SELECT
    substation,
    if(on_lv, 'lv', 'mv') AS dev_level,
    count(*) FILTER (target = 'Outage Expected') AS positives,
    count(*) FILTER (target = 'Outage Not Expected') AS negatives
FROM $prepare_labels
GROUP BY ALL
