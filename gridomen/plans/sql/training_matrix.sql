WITH cells AS (
    SELECT *, 0 AS batch
    FROM (UNPIVOT $training_examples ON COLUMNS('__d7') INTO NAME feature VALUE x)
)
SELECT
    dev_name,
    eval_date,
    dense_rank() OVER (ORDER BY dev_name) - 1 AS dev_id,
    target,
    max(z) FILTER (kept AND feature = 'power_cycle__d7') AS power_cycle__d7,
    max(z) FILTER (kept AND feature = 'overvoltage__d7') AS overvoltage__d7,
    max(z) FILTER (kept AND feature = 'voltage_resume__d7') AS voltage_resume__d7,
    max(z) FILTER (kept AND feature = 'undervoltage__d7') AS undervoltage__d7,
    max(z) FILTER (kept AND feature = 'phase_loss__d7') AS phase_loss__d7,
    max(z) FILTER (kept AND feature = 'neutral_fault__d7') AS neutral_fault__d7,
    max(z) FILTER (kept AND feature = 'overheat__d7') AS overheat__d7
FROM $scaled_cells JOIN $feature_profile USING (feature)
GROUP BY dev_name, eval_date, target
