WITH placed AS (FROM $build_topology)
SELECT
    coalesce(lv, mv) AS substation,
    lvs.meters AS meters_on_lv,
    mvs.meters AS meters_on_mv,
    substation IN (SELECT placed.lv FROM placed WHERE placed.lv != placed.mv) AS on_lv,
    substation IN (SELECT placed.mv FROM placed WHERE placed.lv != placed.mv) AS on_mv
FROM $lv_meters AS lvs FULL JOIN $mv_meters AS mvs ON lv = mv
