SELECT
    src_file,
    lv,
    event_day,
    sum(power_cycle) / meters AS power_cycle,
    sum(overvoltage) / meters AS overvoltage,
    sum(voltage_resume) / meters AS voltage_resume,
    sum(undervoltage) / meters AS undervoltage,
    sum(phase_loss) / meters AS phase_loss,
    sum(neutral_fault) / meters AS neutral_fault,
    sum(overheat) / meters AS overheat
FROM $feature_events LEFT JOIN $lv_meters USING (lv)
WHERE lv IS NOT NULL
GROUP BY src_file, lv, event_day, meters
