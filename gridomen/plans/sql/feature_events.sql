-- Those rows with a 1 in the column of their code's feature and a 0 in the others.
SELECT
    counted.*,
    (feature IS NOT DISTINCT FROM 'power_cycle')::INT AS power_cycle,
    (feature IS NOT DISTINCT FROM 'overvoltage')::INT AS overvoltage,
    (feature IS NOT DISTINCT FROM 'voltage_resume')::INT AS voltage_resume,
    (feature IS NOT DISTINCT FROM 'undervoltage')::INT AS undervoltage,
    (feature IS NOT DISTINCT FROM 'phase_loss')::INT AS phase_loss,
    (feature IS NOT DISTINCT FROM 'neutral_fault')::INT AS neutral_fault,
    (feature IS NOT DISTINCT FROM 'overheat')::INT AS overheat
FROM $counted_rows AS counted LEFT JOIN event_codes USING (code)
