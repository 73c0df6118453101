-- The UTC instant of every readable text in the enclosing statement's time_texts(text).
SELECT text, wall_clock - to_minutes(offset_minutes) AS instant
FROM (
    SELECT DISTINCT
        text,
        try_strptime(text[1:19], '%Y-%m-%d %H:%M:%S') AS wall_clock,
        if(length(text) = 19, 0, if(text[20] = '-', -1, 1)
            * (try_cast(text[21:22] AS BIGINT) * 60 + try_cast(text[24:25] AS BIGINT))
        ) AS offset_minutes
    FROM time_texts
    WHERE regexp_full_match(text, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d([+-]\d\d:[0-5]\d)?')
)
WHERE year(wall_clock) >= 1 AND abs(offset_minutes) <= 18 * 60
