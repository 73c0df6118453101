SELECT
    substation,
    outage_date,
    count(eval_date) AS warnings,
    max(outage_date - eval_date)::INT AS lead_days
FROM $prepare_labels LEFT JOIN $backfill_weekly_predictions
    ON dev_name = substation AND outage_date - eval_date BETWEEN 1 AND 28
WHERE on_lv AND target = 'Outage Expected'
GROUP BY substation, outage_date
