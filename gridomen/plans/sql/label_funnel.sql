SELECT 1 AS stage_no, 'read' AS stage, count(*) AS rows_left FROM $read_outage_registers
UNION ALL SELECT 2, 'in_period', count(*) FROM $classify_outages
UNION ALL SELECT 3, 'trainable', count(*) FROM $trainable_outages
UNION ALL SELECT 4, 'one_level', count(*) FROM $usable_outages
UNION ALL SELECT 5, 'not_recurring', count(*) FROM $prepare_labels
