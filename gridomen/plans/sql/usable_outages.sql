SELECT entry.*, on_mv, on_lv, status
FROM $classify_outages AS entry JOIN $match_outage_levels USING (src_index, src_seq)
WHERE status IN ('lv', 'mv')
