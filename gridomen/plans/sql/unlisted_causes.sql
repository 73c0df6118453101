WITH listed AS (
    SELECT cause AS listed_cause FROM cause_lists
    WHERE cause IS NOT NULL AND list_name IN ('predictable', 'random', 'unknown', 'synthetic_good')
)
SELECT *, (
    SELECT min(listed_cause) FROM listed
    WHERE translate(listed_cause, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ ', 'abcdefghijklmnopqrstuvwxyz')
        = translate(cause, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ ', 'abcdefghijklmnopqrstuvwxyz')
) AS lookalike
FROM (
    SELECT cause, count(*) AS outages, count(DISTINCT substation) AS substations, target
    FROM $classify_outages
    WHERE cause IS NOT NULL AND cause NOT IN (FROM listed)
    GROUP BY cause, target
)
