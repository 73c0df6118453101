WITH weeks AS (FROM $file_weeks), rules AS (SELECT 0.95 AS first_threshold, 1 AS min_rounds)
SELECT
    batch AS src_file,
    dev_name,
    max(round_no) FILTER (NOT survived) AS dropped_in_round,
    arg_max(p_outage, round_no) AS p_outage
FROM $rescorings
GROUP BY batch, dev_name
