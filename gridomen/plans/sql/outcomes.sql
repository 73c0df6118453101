-- The last of five rescorings above 0.95 that each device of the enclosing weeks enters.
WITH rules AS (SELECT 0.95 AS first_threshold, 5 AS min_rounds)
SELECT
    batch,
    dev_name,
    eval_date,
    count_if(survived)::INT AS rounds_passed,
    arg_max(p_outage, round_no) AS p_outage,
    count_if(survived) = 5 AS flagged
FROM $rescorings
WHERE round_no <= 5
GROUP BY ALL
