WITH countdown AS (
    SELECT lv, outage_date, target, unnest(range(15))::INT AS days_before
    FROM $prepare_labels
    WHERE on_lv
)
SELECT
    target,
    days_before,
    count(DISTINCT (countdown.lv, outage_date)) AS labels,
    coalesce(sum(power_cycle), 0) / labels AS power_cycle,
    coalesce(sum(overvoltage), 0) / labels AS overvoltage,
    coalesce(sum(voltage_resume), 0) / labels AS voltage_resume,
    coalesce(sum(undervoltage), 0) / labels AS undervoltage,
    coalesce(sum(phase_loss), 0) / labels AS phase_loss,
    coalesce(sum(neutral_fault), 0) / labels AS neutral_fault,
    coalesce(sum(overheat), 0) / labels AS overheat
FROM countdown LEFT JOIN $prepare_daily_features AS matrix
    ON matrix.lv = countdown.lv AND event_day = outage_date - days_before
GROUP BY target, days_before
