WITH averages AS (
    SELECT 'none' AS averaging, *, 1 AS meters, events AS average FROM $daily_event_counts
    UNION ALL SELECT 'active_meters', * FROM $daily_avg_active_meters
    UNION ALL SELECT 'period_meters', * FROM $daily_avg_period_meters
    UNION ALL SELECT 'topology', * FROM $daily_avg_topology
), aged AS (
    SELECT
        [averaging, src_file] AS batch,
        lv AS dev_name,
        max(event_day) OVER (PARTITION BY src_file) - 1 AS eval_date,
        eval_date - event_day AS age,
        if(feature = 'power_cycle', average, 0) AS power_cycle,
        if(feature = 'overvoltage', average, 0) AS overvoltage,
        if(feature = 'voltage_resume', average, 0) AS voltage_resume,
        if(feature = 'undervoltage', average, 0) AS undervoltage,
        if(feature = 'phase_loss', average, 0) AS phase_loss,
        if(feature = 'neutral_fault', average, 0) AS neutral_fault,
        if(feature = 'overheat', average, 0) AS overheat
    FROM averages LEFT JOIN event_codes USING (code)
),
weeks AS (FROM $active_weeks),
faults AS (SELECT * FROM $classify_outages WHERE target = 'Outage Expected')
SELECT
    batch[1] AS averaging,
    count(*) AS scored,
    count(*) FILTER (fails) AS failed,
    count(*) FILTER (warned) AS flagged,
    count(*) FILTER (warned AND fails) AS hits,
    hits / nullif(flagged, 0) AS hit_rate,
    hits / nullif(failed, 0) AS recall
FROM (
    SELECT batch, flagged AS warned, EXISTS (
        FROM faults WHERE substation = dev_name AND outage_date - eval_date BETWEEN 2 AND 8
    ) AS fails
    FROM $outcomes
)
GROUP BY averaging
