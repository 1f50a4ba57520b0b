SELECT meter_id, period_id, first_day, last_day, plan_id,
    CAST(usage_charge_x AS DOUBLE) AS usage_charge, CAST(daily_charge_x AS DOUBLE) AS daily_charge,
    total_d AS total_charge, estimated_bill
FROM plan_estimates
