SELECT s.meter_id, s.period_id, s.first_day, s.last_day, count(d.local_date) AS days_with_data,
    avg(CAST(d.day_charge AS DOUBLE)) AS avg_daily_charge, avg(CAST(d.kwh AS DOUBLE)) AS avg_daily_kwh
FROM statement s
LEFT JOIN (SELECT pd.*, r.plan_id,
               CAST(pd.night_kwh AS DECIMAL(38,12)) * r.night_rate
               + CAST(pd.weekend_kwh AS DECIMAL(38,12)) * r.weekend_rate
               + CAST(pd.peak_kwh AS DECIMAL(38,12)) * r.peak_rate
               + CAST(pd.off_peak_kwh AS DECIMAL(38,12)) * r.off_peak_rate + r.daily_rate AS day_charge
           FROM period_dates pd CROSS JOIN rates r) d
    ON d.meter_id = s.meter_id AND d.period_id = s.period_id AND d.first_day = s.first_day
   AND d.last_day = s.last_day AND d.plan_id = s.plan_id
GROUP BY s.meter_id, s.period_id, s.first_day, s.last_day
