SELECT meter_id, source_file, row_no, usage_kwh,
    CAST(CASE WHEN band = 'night' THEN usage_kwh ELSE 0 END AS DECIMAL(18,4)) AS night_kwh,
    CAST(CASE WHEN band = 'weekend' THEN usage_kwh ELSE 0 END AS DECIMAL(18,4)) AS weekend_kwh,
    CAST(CASE WHEN band = 'peak' THEN usage_kwh ELSE 0 END AS DECIMAL(18,4)) AS peak_kwh,
    CAST(CASE WHEN band = 'off_peak' THEN usage_kwh ELSE 0 END AS DECIMAL(18,4)) AS off_peak_kwh,
    CAST(CASE WHEN band IN ('peak', 'off_peak') THEN usage_kwh ELSE 0 END AS DECIMAL(18,4)) AS weekday_kwh
FROM valid
