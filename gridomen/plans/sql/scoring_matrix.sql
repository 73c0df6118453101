WITH cells AS (
    SELECT *, src_file AS batch
    FROM (UNPIVOT $trim_activity_outliers ON COLUMNS('__d7') INTO NAME feature VALUE x)
)
SELECT
    src_file,
    dev_name,
    eval_date,
    max(z) FILTER (feature = 'power_cycle__d7') AS power_cycle__d7,
    max(z) FILTER (feature = 'overvoltage__d7') AS overvoltage__d7,
    max(z) FILTER (feature = 'voltage_resume__d7') AS voltage_resume__d7,
    max(z) FILTER (feature = 'undervoltage__d7') AS undervoltage__d7,
    max(z) FILTER (feature = 'phase_loss__d7') AS phase_loss__d7,
    max(z) FILTER (feature = 'neutral_fault__d7') AS neutral_fault__d7,
    max(z) FILTER (feature = 'overheat__d7') AS overheat__d7
FROM $scaled_cells
GROUP BY ALL
