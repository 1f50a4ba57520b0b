SELECT s.meter_id, s.period_id, s.first_day, s.last_day, s.plan_id, b.start_utc, b.end_utc,
    s.days_in_period, s.days_complete, s.days_remaining,
    CASE WHEN s.usage_kwh <> 0 THEN 100.0 * CAST(s.night_kwh AS DOUBLE) / CAST(s.usage_kwh AS DOUBLE) END AS night_perc,
    CASE WHEN s.usage_kwh <> 0 THEN 100.0 * CAST(s.weekend_kwh AS DOUBLE) / CAST(s.usage_kwh AS DOUBLE) END AS weekend_perc,
    CASE WHEN s.usage_kwh <> 0 THEN 100.0 * CAST(s.peak_kwh + s.off_peak_kwh AS DOUBLE) / CAST(s.usage_kwh AS DOUBLE) END AS weekday_perc,
    CASE WHEN s.usage_kwh <> 0 THEN 100.0 * CAST(s.off_peak_kwh AS DOUBLE) / CAST(s.usage_kwh AS DOUBLE) END AS off_peak_perc,
    CASE WHEN s.usage_kwh <> 0 THEN 100.0 * CAST(s.peak_kwh AS DOUBLE) / CAST(s.usage_kwh AS DOUBLE) END AS peak_perc,
    CAST(s.usage_kwh AS DECIMAL(18,4)) AS usage_kwh, CAST(s.night_kwh AS DECIMAL(18,4)) AS night_kwh,
    CAST(s.weekend_kwh AS DECIMAL(18,4)) AS weekend_kwh, CAST(s.peak_kwh AS DECIMAL(18,4)) AS peak_kwh,
    CAST(s.off_peak_kwh AS DECIMAL(18,4)) AS off_peak_kwh,
    CAST(s.peak_kwh + s.off_peak_kwh AS DECIMAL(18,4)) AS weekday_kwh,
    CAST(s.usage_charge_x AS DOUBLE) AS usage_charge, CAST(s.daily_charge_x AS DOUBLE) AS daily_charge,
    s.total_d AS total_charge,
    CASE WHEN s.days_with_data > 0 THEN s.total_d / s.days_with_data END AS avg_daily_charge,
    CASE WHEN s.days_with_data > 0 THEN CAST(s.usage_kwh AS DOUBLE) / s.days_with_data END AS avg_daily_kwh,
    CASE WHEN s.days_with_data > 0 THEN s.total_d + s.total_d / s.days_with_data * s.days_remaining END
        AS projected_charge,
    s.estimated_bill,
    CASE WHEN s.days_with_data > 0 THEN CAST(s.usage_kwh AS DOUBLE)
        + CAST(s.usage_kwh AS DOUBLE) / s.days_with_data * s.days_remaining END AS projected_kwh
FROM statement s JOIN bounds b ON b.meter_id = s.meter_id AND b.period_id = s.period_id
    AND b.first_day = s.first_day AND b.last_day = s.last_day
