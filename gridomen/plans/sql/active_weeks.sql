-- The newer bucket of lookback_sums, where it shows any activity.
SELECT batch, dev_name, eval_date, COLUMNS('__d7')
FROM $lookback_sums
WHERE list_sum([*COLUMNS('__d7')]) > 0
