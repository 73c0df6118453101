WITH cells AS (FROM $daily_event_counts),
matrices AS (
    SELECT
        src_file,
        unnest((SELECT list(DISTINCT code) FROM cells)) AS code,
        count(DISTINCT (lv, event_day)) AS matrix_rows
    FROM cells
    GROUP BY src_file
)
SELECT
    src_file,
    code,
    matrix_rows,
    coalesce(sum(events), 0)::BIGINT AS events,
    matrix_rows - count(cells.events) AS zero_cells
FROM matrices LEFT JOIN cells USING (src_file, code)
GROUP BY src_file, code, matrix_rows
