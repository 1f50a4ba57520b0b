SELECT meter_id, local_date, CAST(year(local_date) AS INT) AS year, CAST(month(local_date) AS INT) AS month,
    CAST(day(local_date) AS INT) AS day, plan_id, n_readings,
    CAST(usage_kwh AS DECIMAL(18,4)) AS usage_kwh, CAST(night_kwh AS DECIMAL(18,4)) AS night_kwh,
    CAST(weekend_kwh AS DECIMAL(18,4)) AS weekend_kwh, CAST(peak_kwh AS DECIMAL(18,4)) AS peak_kwh,
    CAST(off_peak_kwh AS DECIMAL(18,4)) AS off_peak_kwh,
    CAST(peak_kwh + off_peak_kwh AS DECIMAL(18,4)) AS weekday_kwh,
    CAST(usage_charge_x AS DOUBLE) AS usage_charge, CAST(daily_rate AS DOUBLE) AS daily_charge,
    CAST(usage_charge_x + daily_rate AS DOUBLE) AS total_charge
FROM priced_days
