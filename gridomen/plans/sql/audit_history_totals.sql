WITH daily AS (
    SELECT
        src_file,
        eval_date,
        coalesce(sum(
            power_cycle + overvoltage + voltage_resume + undervoltage + phase_loss + neutral_fault
            + overheat
        ) FILTER (age BETWEEN 0 AND 13), 0) AS expected,
        count(*) FILTER (age BETWEEN 0 AND 13 AND overheat IS NULL) AS unknown_rows
    FROM $aged_days
    GROUP BY src_file, eval_date
), bucketed AS (
    SELECT src_file, sum(total) AS total, count(*) AS rows_in_file
    FROM (SELECT src_file, list_sum([*COLUMNS('__d')]) AS total FROM $history_features_bucketed)
    GROUP BY src_file
)
SELECT
    src_file,
    eval_date,
    expected,
    coalesce(total, 0) AS actual,
    coalesce(rows_in_file, 0) AS devices,
    unknown_rows,
    abs(expected - actual) < 0.0005 AS ok
FROM daily LEFT JOIN bucketed USING (src_file)
