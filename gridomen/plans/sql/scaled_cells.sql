-- The enclosing statement's cells(batch, feature, x, ...) with x scaled within its batch, as z.
SELECT * REPLACE (if(abs(z) < 1e-9, 0, z) AS z)
FROM (
    SELECT *, if(flat, 0, (y - avg(y) OVER peers) / stddev_pop(y) OVER peers) AS z
    FROM (
        SELECT *, if(
            abs(avg(centred ** 3) OVER peers) >= 0.75 * (avg(centred ** 2) OVER peers) ** 1.5,
            ((1 + x) ** 0.15 - 1) / 0.15,
            x
        ) AS y
        FROM (
            SELECT
                *,
                x - avg(x) OVER peers AS centred,
                max(x) OVER peers - min(x) OVER peers <= 1e-9 AS flat
            FROM cells
            WINDOW peers AS (PARTITION BY batch, feature)
        )
        WINDOW peers AS (PARTITION BY batch, feature)
    )
    WINDOW peers AS (PARTITION BY batch, feature)
)
