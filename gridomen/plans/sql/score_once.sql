WITH weeks AS (FROM $file_weeks), rules AS (SELECT 0.95 AS first_threshold, 1 AS min_rounds)
SELECT
    batch AS src_file,
    dev_name,
    eval_date,
    if(p_outage > 0.5, 'Outage Expected', 'Outage Not Expected') AS predicted,
    1 - p_outage AS p_no_outage,
    p_outage,
    survived AS confident
FROM $rescorings
WHERE round_no = 1
