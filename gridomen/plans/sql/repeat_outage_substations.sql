SELECT
    substation,
    status AS dev_level,
    count(*) AS outage_days,
    min(outage_date) AS first_date,
    max(outage_date) AS last_date,
    min(gap)::INT AS shortest_gap
FROM $outage_days
GROUP BY substation, status
HAVING count(*) > 1
