SELECT * FROM $prepare_daily_features WHERE lv IN (SELECT lv FROM $prepare_labels)
