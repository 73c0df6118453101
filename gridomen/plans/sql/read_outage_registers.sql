WITH time_texts AS (SELECT begin_time AS text FROM register_2019)
SELECT
    1 AS src_index,
    row_no AS src_seq,
    started_at AS outage_ts,
    customers_off AS affected_customers,
    station AS substation,
    fault_cause AS cause
FROM register_2018
UNION ALL
SELECT 2, entry_no, instant, consumers_hit, object_name, cause_text
FROM register_2019 LEFT JOIN $parsed_times ON text = begin_time
