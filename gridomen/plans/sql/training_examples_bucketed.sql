WITH aged AS (FROM $days_before_outages)
SELECT dev_name, eval_date, COLUMNS('__d'), target
FROM $lookback_sums JOIN $prepare_labels ON substation = dev_name AND outage_date = eval_date + 1
