WITH RECURSIVE placed AS (FROM $build_topology),
links AS (SELECT DISTINCT a.lv, b.lv AS peer FROM placed AS a JOIN placed AS b USING (meter)),
reach(lv, origin) AS (
    SELECT DISTINCT lv, lv FROM placed
    UNION
    SELECT peer, origin FROM reach JOIN links USING (lv) WHERE origin < peer
),
grouped AS (SELECT lv, min(origin) AS group_name FROM reach GROUP BY lv)
SELECT *
FROM grouped
JOIN (
    SELECT
        group_name,
        count(DISTINCT lv) AS group_lvs,
        count(*) AS group_placements,
        count(DISTINCT meter) AS group_meters
    FROM grouped JOIN placed USING (lv)
    GROUP BY group_name
) USING (group_name)
