SELECT
    src_index,
    src_seq,
    substation,
    outage_date,
    cause,
    CASE
        WHEN list_has_any(lists, ['predictable', 'synthetic_good']) THEN 'Predictable'
        WHEN list_contains(lists, 'random') THEN 'Random_UnPredictable'
        WHEN list_contains(lists, 'unknown') THEN 'Unknown'
        ELSE cause
    END AS cause_class,
    CASE
        WHEN list_contains(lists, 'synthetic_good') THEN 'Outage Not Expected'
        WHEN list_contains(lists, 'random') THEN 'Random'
        WHEN list_contains(lists, 'unknown') THEN 'Unknown'
        WHEN cause IN ('Outage Not Expected', 'Random', 'Unknown') THEN cause
        ELSE 'Outage Expected'
    END AS target
FROM $outages_in_period
