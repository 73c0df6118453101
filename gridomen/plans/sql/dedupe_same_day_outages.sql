SELECT substation, outage_date, src_index, src_seq, cause, target, entries, conflicting
FROM $outage_days
JOIN (
    SELECT substation, outage_date, count(*) AS entries, count(DISTINCT target) > 1 AS conflicting
    FROM $usable_outages
    GROUP BY substation, outage_date
) USING (substation, outage_date)
