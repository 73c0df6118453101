-- The entries of the label period, with the names of the lists that their cause is on.
SELECT
    * REPLACE (nullif(replace(substation, ' ', ''), '') AS substation),
    outage_ts::DATE AS outage_date,
    if(cause IS NULL, ['unknown'], coalesce(
        (SELECT list(list_name) FROM cause_lists WHERE cause_lists.cause = entry.cause), []
    )) AS lists
FROM $read_outage_registers AS entry
WHERE outage_ts > TIMESTAMP '2018-01-10' AND outage_ts < TIMESTAMP '2019-07-01'
