-- Every scored device, and whether a real fault struck it in the week after its file ended.
WITH faults AS (SELECT * FROM $classify_outages WHERE target = 'Outage Expected')
SELECT *, EXISTS (
    FROM faults WHERE substation = dev_name AND outage_date - eval_date BETWEEN 2 AND 8
) AS fails
FROM $score_once
