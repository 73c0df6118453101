WITH entries AS (
    SELECT usable.*, affected_customers
    FROM $usable_outages AS usable JOIN $read_outage_registers USING (src_index, src_seq)
)
SELECT
    entries.substation,
    opening.outage_date AS first_date,
    max(entries.outage_date) AS last_date,
    count(DISTINCT entries.outage_date) AS outage_days,
    count(*) AS entries,
    max(affected_customers) AS max_customers
FROM entries ASOF JOIN $prepare_labels AS opening
    ON entries.substation = opening.substation AND entries.outage_date >= opening.outage_date
GROUP BY ALL
