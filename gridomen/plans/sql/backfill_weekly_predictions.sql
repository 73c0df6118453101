WITH weeks AS (SELECT eval_date AS batch, * FROM $rolling_week_features WHERE isodow(eval_date) = 7)
SELECT eval_date, dev_name, p_outage FROM $outcomes WHERE flagged
