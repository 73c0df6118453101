WITH named AS (SELECT substation FROM $trainable_outages WHERE substation IS NOT NULL)
SELECT meter, lv, mv, lv IN (FROM named) AS lv_named, mv IN (FROM named) AS mv_named
FROM $build_topology
WHERE lv != mv AND (lv IN (FROM named) OR mv IN (FROM named))
