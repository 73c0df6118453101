WITH time_texts AS (SELECT ts AS text FROM meter_log)
SELECT
    src_seq,
    src_file,
    nullif(replace(meter, ' ', ''), '') AS meter,
    nullif(replace(lv, ' ', ''), '') AS lv,
    nullif(replace(mv, ' ', ''), '') AS mv,
    instant AS event_ts,
    instant::DATE AS event_day,
    nullif(code, '') AS code
FROM meter_log LEFT JOIN $parsed_times ON text = ts
