SELECT
    src_file,
    dev_name,
    eval_date,
    sum(sent)::BIGINT AS events,
    count(*) AS meters,
    first(meter ORDER BY sent DESC, meter) AS loudest_meter,
    max(sent) / sum(sent) AS loudest_share
FROM (
    SELECT src_file, dev_name, eval_date, meter, count(*) AS sent
    FROM $predict_outages JOIN $feature_events USING (src_file)
    WHERE lv = dev_name AND eval_date - event_day BETWEEN 0 AND 6 AND 1 IN (
        power_cycle, overvoltage, voltage_resume, undervoltage, phase_loss, neutral_fault, overheat
    )
    GROUP BY ALL
)
GROUP BY ALL
