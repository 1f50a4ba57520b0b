SELECT meter_id, CAST(year(local_date) AS INT) AS year, CAST(month(local_date) AS INT) AS month,
    CASE WHEN sum(usage_kwh) <> 0 THEN 100.0 * CAST(sum(night_kwh) AS DOUBLE) / CAST(sum(usage_kwh) AS DOUBLE) END AS night_perc,
    CASE WHEN sum(usage_kwh) <> 0 THEN 100.0 * CAST(sum(weekend_kwh) AS DOUBLE) / CAST(sum(usage_kwh) AS DOUBLE) END AS weekend_perc,
    CASE WHEN sum(usage_kwh) <> 0 THEN 100.0 * CAST(sum(peak_kwh + off_peak_kwh) AS DOUBLE) / CAST(sum(usage_kwh) AS DOUBLE) END AS weekday_perc,
    CASE WHEN sum(usage_kwh) <> 0 THEN 100.0 * CAST(sum(off_peak_kwh) AS DOUBLE) / CAST(sum(usage_kwh) AS DOUBLE) END AS off_peak_perc,
    CASE WHEN sum(usage_kwh) <> 0 THEN 100.0 * CAST(sum(peak_kwh) AS DOUBLE) / CAST(sum(usage_kwh) AS DOUBLE) END AS peak_perc
FROM priced_days GROUP BY meter_id, year(local_date), month(local_date)
