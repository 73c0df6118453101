-- The first entry of each substation and day, with the days since the one before.
SELECT *, outage_date - lag(outage_date) OVER (PARTITION BY substation ORDER BY outage_date) AS gap
FROM (
    SELECT * FROM $usable_outages
    QUALIFY row_number() OVER (PARTITION BY substation, outage_date ORDER BY src_index, src_seq) = 1
)
