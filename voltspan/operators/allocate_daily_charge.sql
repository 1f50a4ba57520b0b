SELECT v.meter_id, v.source_file, v.row_no, v.local_date,
    CAST(r.daily_rate AS DOUBLE) / count(*) OVER (PARTITION BY v.meter_id, v.local_date) AS daily_charge
FROM valid v JOIN meters m ON m.meter_id = v.meter_id JOIN rates r ON r.plan_id = m.plan_id
