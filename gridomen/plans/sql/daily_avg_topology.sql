SELECT *, events / meters AS average FROM $daily_event_counts LEFT JOIN $lv_meters USING (lv)
