-- The enclosing statement's weeks(batch, ...) with each total, and whether it is within bounds.
SELECT
    *,
    median(total) OVER (PARTITION BY batch) AS median_total,
    avg(total) OVER (PARTITION BY batch) AS mean_total,
    total BETWEEN median_total / 3 - 1e-9 AND mean_total * 3 + 1e-9 AS within_bounds
FROM (SELECT *, list_sum([*COLUMNS('__d7')]) AS total FROM weeks)
