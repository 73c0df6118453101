-- The log rows that are events on every level for which they name a device.
SELECT * FROM $stage_meter_log
WHERE meter IS NOT NULL AND event_day IS NOT NULL AND code IS NOT NULL
