SELECT * FROM $classify_outages WHERE target IN ('Outage Expected', 'Outage Not Expected')
