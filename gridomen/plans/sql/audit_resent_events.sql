WITH copies AS (
    SELECT src_seq, row_number() OVER event AS copy_no, first(src_file) OVER event AS first_file
    FROM $counted_rows
    WINDOW event AS (PARTITION BY meter, event_ts, code ORDER BY src_file, src_seq)
)
SELECT
    src_file,
    count(copy_no) AS comparable,
    count(*) FILTER (copy_no = 1) AS originals,
    count(*) FILTER (copy_no > 1 AND first_file = src_file) AS resent_in_file,
    count(*) FILTER (first_file < src_file) AS resent_from_earlier
FROM meter_log LEFT JOIN copies USING (src_seq)
GROUP BY src_file
