SELECT meter_id, period_id, first_day, last_day, plan_id, estimated_bill,
    CAST(CASE WHEN estimated_bill IS NOT NULL THEN 1 + (
        SELECT count(*) FROM plan_estimates o
        WHERE o.meter_id = e.meter_id AND o.period_id = e.period_id AND o.first_day = e.first_day
          AND o.last_day = e.last_day AND o.estimated_bill < e.estimated_bill) END AS INT) AS plan_rank
FROM plan_estimates e WHERE period_id LIKE 'YR%'
