SELECT
    substation,
    outage_date,
    cause,
    cause_class,
    target,
    on_mv,
    on_lv,
    if(on_lv, substation, NULL) AS lv,
    if(on_mv, substation, NULL) AS mv
FROM $outage_days
WHERE gap IS NULL OR gap >= 8
