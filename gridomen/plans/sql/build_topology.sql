SELECT *, count(*) OVER (PARTITION BY mv) AS meters_on_mv
FROM (
    SELECT *, count(*) OVER (PARTITION BY lv) AS meters_on_lv
    FROM (SELECT DISTINCT meter, lv, mv FROM $meter_first_parent WHERE lv IS NOT NULL)
)
WHERE mv IS NOT NULL
