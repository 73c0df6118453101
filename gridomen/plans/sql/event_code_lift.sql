WITH examples AS (SELECT *, target = 'Outage Expected' AS positive FROM $training_examples),
shown AS (
    SELECT DISTINCT dev_name, eval_date, positive, code
    FROM examples JOIN $daily_event_counts
        ON lv = dev_name AND eval_date - event_day BETWEEN 0 AND 6
)
SELECT
    code,
    if(feature IN (
        'power_cycle', 'overvoltage', 'voltage_resume', 'undervoltage', 'phase_loss',
        'neutral_fault', 'overheat'
    ), feature, NULL) AS feature,
    positives,
    negatives,
    (positives / (SELECT nullif(count(*), 0) FROM examples WHERE positive))
        / (nullif(negatives, 0) / (SELECT count(*) FROM examples WHERE NOT positive)) AS lift
FROM (
    SELECT
        code,
        count(*) FILTER (positive) AS positives,
        count(*) FILTER (NOT positive) AS negatives
    FROM shown
    GROUP BY code
)
LEFT JOIN event_codes USING (code)
