SELECT meter_id, period_id, first_day, last_day, plan_id, days_in_period, days_complete, days_remaining,
    CAST(usage_kwh AS DECIMAL(18,4)) AS usage_kwh, total_d AS total_charge,
    CASE WHEN days_with_data > 0 THEN total_d / days_with_data END AS avg_daily_charge,
    CASE WHEN days_with_data > 0 THEN total_d + total_d / days_with_data * days_remaining END
        AS projected_charge,
    estimated_bill,
    CASE WHEN days_with_data > 0 THEN CAST(usage_kwh AS DOUBLE)
        + CAST(usage_kwh AS DOUBLE) / days_with_data * days_remaining END AS projected_kwh
FROM statement
