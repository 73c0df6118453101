WITH cells AS (
    SELECT feature, x, x - avg(x) OVER (PARTITION BY feature) AS centred
    FROM (UNPIVOT $training_examples ON COLUMNS('__d7') INTO NAME feature VALUE x)
), moments AS (
    SELECT
        feature,
        count(*) AS examples,
        count(*) FILTER (x = 0) AS zeros,
        count(*) FILTER (abs(x - 1) <= 1e-9) AS ones,
        avg(x) AS mean,
        if(max(x) - min(x) <= 1e-9, 0, stddev_pop(x)) AS deviation,
        if(max(x) - min(x) <= 1e-9, NULL, avg(centred ** 3) / stddev_pop(x) ** 3) AS skewness
    FROM cells
    GROUP BY feature
)
SELECT
    * REPLACE (if(abs(skewness) < 1e-9, 0, skewness) AS skewness),
    1000 * greatest(zeros, ones) < 995 * examples AS kept,
    coalesce(abs(skewness) >= 0.75, false) AS skewed
FROM moments
