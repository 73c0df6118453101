-- Two weekly buckets over the enclosing statement's aged(batch, dev_name, eval_date, age, ...).
SELECT
    batch,
    dev_name,
    eval_date,
    coalesce(sum(power_cycle) FILTER (age <= 6), 0) AS power_cycle__d7,
    coalesce(sum(overvoltage) FILTER (age <= 6), 0) AS overvoltage__d7,
    coalesce(sum(voltage_resume) FILTER (age <= 6), 0) AS voltage_resume__d7,
    coalesce(sum(undervoltage) FILTER (age <= 6), 0) AS undervoltage__d7,
    coalesce(sum(phase_loss) FILTER (age <= 6), 0) AS phase_loss__d7,
    coalesce(sum(neutral_fault) FILTER (age <= 6), 0) AS neutral_fault__d7,
    coalesce(sum(overheat) FILTER (age <= 6), 0) AS overheat__d7,
    coalesce(sum(power_cycle) FILTER (age > 6), 0) AS power_cycle__d14,
    coalesce(sum(overvoltage) FILTER (age > 6), 0) AS overvoltage__d14,
    coalesce(sum(voltage_resume) FILTER (age > 6), 0) AS voltage_resume__d14,
    coalesce(sum(undervoltage) FILTER (age > 6), 0) AS undervoltage__d14,
    coalesce(sum(phase_loss) FILTER (age > 6), 0) AS phase_loss__d14,
    coalesce(sum(neutral_fault) FILTER (age > 6), 0) AS neutral_fault__d14,
    coalesce(sum(overheat) FILTER (age > 6), 0) AS overheat__d14
FROM aged
WHERE age BETWEEN 0 AND 13
GROUP BY batch, dev_name, eval_date
