WITH entries AS (FROM $outages_in_period)
SELECT
    list_name,
    (SELECT count(*) FROM entries WHERE list_contains(lists, list_name)) AS outages,
    (SELECT count(*) FROM entries) AS in_period
FROM (VALUES ('predictable'), ('random'), ('unknown')) AS names(list_name)
