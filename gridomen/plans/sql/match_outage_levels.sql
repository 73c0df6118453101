WITH parented AS (SELECT lv, mv FROM $build_topology WHERE lv != mv)
SELECT
    *,
    CASE WHEN on_lv AND on_mv THEN 'both' WHEN on_lv THEN 'lv' WHEN on_mv THEN 'mv' ELSE 'none' END
        AS status
FROM (
    SELECT
        src_index,
        src_seq,
        substation,
        EXISTS (FROM parented WHERE lv = substation) AS on_lv,
        EXISTS (FROM parented WHERE mv = substation) AS on_mv
    FROM $trainable_outages
)
