WITH aged AS (SELECT * FROM $days_before_outages WHERE age <= 6)
SELECT dev_name, eval_date, COLUMNS('__d7'), target, cause, cause_class
FROM $lookback_sums JOIN $prepare_labels ON substation = dev_name AND outage_date = eval_date + 1
