SELECT * RENAME (src_file AS batch) FROM $history_features
