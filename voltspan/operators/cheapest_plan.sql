SELECT meter_id, period_id, first_day, last_day,
    arg_min(plan_id, (estimated_bill, plan_id)) AS plan_id, min(estimated_bill) AS estimated_bill,
    count(*) AS n_plans
FROM plan_estimates WHERE estimated_bill IS NOT NULL
GROUP BY meter_id, period_id, first_day, last_day
