SELECT meter_id, CAST(year(local_date) AS INT) AS year, CAST(month(local_date) AS INT) AS month,
    count(*) AS days,
    CAST(sum(usage_kwh) AS DECIMAL(18,4)) AS usage_kwh, CAST(sum(night_kwh) AS DECIMAL(18,4)) AS night_kwh,
    CAST(sum(weekend_kwh) AS DECIMAL(18,4)) AS weekend_kwh, CAST(sum(peak_kwh) AS DECIMAL(18,4)) AS peak_kwh,
    CAST(sum(off_peak_kwh) AS DECIMAL(18,4)) AS off_peak_kwh,
    CAST(sum(peak_kwh + off_peak_kwh) AS DECIMAL(18,4)) AS weekday_kwh,
    CAST(sum(usage_charge_x) AS DOUBLE) AS usage_charge, CAST(sum(daily_rate) AS DOUBLE) AS daily_charge,
    CAST(sum(usage_charge_x + daily_rate) AS DOUBLE) AS total_charge
FROM priced_days
GROUP BY meter_id, year(local_date), month(local_date)
