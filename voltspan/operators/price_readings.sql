SELECT v.meter_id, v.source_file, v.row_no, v.ts_utc, v.local_ts, m.plan_id, v.band,
    CASE v.band WHEN 'night' THEN r.night_rate WHEN 'weekend' THEN r.weekend_rate
        WHEN 'peak' THEN r.peak_rate ELSE r.off_peak_rate END AS rate,
    v.usage_kwh,
    CAST(CASE WHEN v.band = 'night' THEN v.usage_kwh ELSE 0 END AS DECIMAL(18,4)) AS night_kwh,
    CAST(CASE WHEN v.band = 'weekend' THEN v.usage_kwh ELSE 0 END AS DECIMAL(18,4)) AS weekend_kwh,
    CAST(CASE WHEN v.band = 'peak' THEN v.usage_kwh ELSE 0 END AS DECIMAL(18,4)) AS peak_kwh,
    CAST(CASE WHEN v.band = 'off_peak' THEN v.usage_kwh ELSE 0 END AS DECIMAL(18,4)) AS off_peak_kwh,
    CAST(CASE WHEN v.band IN ('peak', 'off_peak') THEN v.usage_kwh ELSE 0 END AS DECIMAL(18,4)) AS weekday_kwh,
    CAST(CAST(v.usage_kwh AS DECIMAL(38,12)) * CASE v.band WHEN 'night' THEN r.night_rate
        WHEN 'weekend' THEN r.weekend_rate WHEN 'peak' THEN r.peak_rate ELSE r.off_peak_rate END
        AS DOUBLE) AS usage_charge,
    CAST(r.daily_rate AS DOUBLE) / count(*) OVER (PARTITION BY v.meter_id, v.local_date) AS daily_charge,
    CAST(CAST(v.usage_kwh AS DECIMAL(38,12)) * CASE v.band WHEN 'night' THEN r.night_rate
        WHEN 'weekend' THEN r.weekend_rate WHEN 'peak' THEN r.peak_rate ELSE r.off_peak_rate END
        AS DOUBLE) + CAST(r.daily_rate AS DOUBLE) / count(*) OVER (PARTITION BY v.meter_id, v.local_date)
        AS total_charge
FROM valid v JOIN meters m ON m.meter_id = v.meter_id JOIN rates r ON r.plan_id = m.plan_id
