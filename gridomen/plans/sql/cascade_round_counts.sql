WITH weeks AS (FROM $file_weeks),
rules AS (SELECT 0.97 AS first_threshold, 5 AS min_rounds),
entries AS (FROM $rescorings)
SELECT
    batch AS src_file,
    round_no::INT AS round_no,
    if(round_no = 1, 0.97, 0.95)::DOUBLE AS threshold,
    count(dev_name) AS entered,
    count(*) FILTER (survived) AS survived
FROM (SELECT DISTINCT batch, unnest(range(1, 6)) AS round_no FROM entries)
LEFT JOIN entries USING (batch, round_no)
GROUP BY batch, round_no
