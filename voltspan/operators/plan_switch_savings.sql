WITH best AS (
    SELECT meter_id, period_id, first_day, last_day,
        arg_min(plan_id, (estimated_bill, plan_id)) AS best_plan, min(estimated_bill) AS best_bill
    FROM plan_estimates WHERE estimated_bill IS NOT NULL
    GROUP BY meter_id, period_id, first_day, last_day
)
SELECT b.meter_id, b.period_id, b.first_day, b.last_day, m.plan_id AS current_plan,
    e.estimated_bill AS current_bill, b.best_plan, b.best_bill,
    greatest(e.estimated_bill - b.best_bill, 0.0) AS saving
FROM best b JOIN meters m ON m.meter_id = b.meter_id
JOIN plan_estimates e ON e.meter_id = b.meter_id AND e.period_id = b.period_id
    AND e.first_day = b.first_day AND e.last_day = b.last_day AND e.plan_id = m.plan_id
