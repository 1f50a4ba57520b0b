SELECT v.meter_id, v.source_file, v.row_no, m.plan_id, v.band,
    CASE v.band WHEN 'night' THEN r.night_rate WHEN 'weekend' THEN r.weekend_rate
        WHEN 'peak' THEN r.peak_rate ELSE r.off_peak_rate END AS rate
FROM valid v JOIN meters m ON m.meter_id = v.meter_id JOIN rates r ON r.plan_id = m.plan_id
