WITH earlier AS (
    SELECT * FROM $outage_days
    WHERE src_index = 1
    QUALIFY coalesce(
        outage_date - lag(outage_date) OVER (PARTITION BY substation ORDER BY outage_date), 8
    ) >= 8
)
SELECT
    substation,
    outage_date,
    CASE WHEN earlier.target IS NULL THEN 'added' WHEN later.target IS NULL THEN 'removed'
        ELSE 'kept' END AS change,
    coalesce(earlier.target, later.target) AS target,
    coalesce(earlier.cause, later.cause) AS cause
FROM earlier FULL JOIN $prepare_labels AS later USING (substation, outage_date)
