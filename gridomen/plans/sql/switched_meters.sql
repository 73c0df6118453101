SELECT *
FROM (
    SELECT meter, count(*) AS placements, count(DISTINCT lv) AS lvs, count(DISTINCT mv) AS mvs
    FROM $build_topology
    GROUP BY meter
    HAVING count(*) > 1
)
JOIN (
    SELECT meter, arg_max(lv, src_file) AS latest_lv, arg_max(mv, src_file) AS latest_mv
    FROM $meter_first_parent
    WHERE lv IS NOT NULL AND mv IS NOT NULL
    GROUP BY meter
) USING (meter)
