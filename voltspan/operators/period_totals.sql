SELECT meter_id, period_id, first_day, last_day, plan_id, n_readings,
    CAST(usage_kwh AS DECIMAL(18,4)) AS usage_kwh, CAST(night_kwh AS DECIMAL(18,4)) AS night_kwh,
    CAST(weekend_kwh AS DECIMAL(18,4)) AS weekend_kwh, CAST(peak_kwh AS DECIMAL(18,4)) AS peak_kwh,
    CAST(off_peak_kwh AS DECIMAL(18,4)) AS off_peak_kwh,
    CAST(peak_kwh + off_peak_kwh AS DECIMAL(18,4)) AS weekday_kwh,
    CAST(usage_charge_x AS DOUBLE) AS usage_charge, CAST(daily_charge_x AS DOUBLE) AS daily_charge,
    total_d AS total_charge
FROM statement
