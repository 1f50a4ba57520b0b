SELECT meter_id, period_id, first_day, last_day,
    CASE WHEN usage_kwh <> 0 THEN 100.0 * CAST(night_kwh AS DOUBLE) / CAST(usage_kwh AS DOUBLE) END AS night_perc,
    CASE WHEN usage_kwh <> 0 THEN 100.0 * CAST(weekend_kwh AS DOUBLE) / CAST(usage_kwh AS DOUBLE) END AS weekend_perc,
    CASE WHEN usage_kwh <> 0 THEN 100.0 * CAST(peak_kwh + off_peak_kwh AS DOUBLE) / CAST(usage_kwh AS DOUBLE) END AS weekday_perc,
    CASE WHEN usage_kwh <> 0 THEN 100.0 * CAST(off_peak_kwh AS DOUBLE) / CAST(usage_kwh AS DOUBLE) END AS off_peak_perc,
    CASE WHEN usage_kwh <> 0 THEN 100.0 * CAST(peak_kwh AS DOUBLE) / CAST(usage_kwh AS DOUBLE) END AS peak_perc
FROM statement
