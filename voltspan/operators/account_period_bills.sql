SELECT m.account_id, s.period_id, count(DISTINCT s.meter_id) AS meters,
    count(DISTINCT CASE WHEN s.estimated_bill IS NOT NULL THEN s.meter_id END) AS billed_meters,
    sum(s.estimated_bill) AS estimated_bill,
    sum(CASE WHEN s.days_with_data > 0 THEN CAST(s.usage_kwh AS DOUBLE)
        + CAST(s.usage_kwh AS DOUBLE) / s.days_with_data * s.days_remaining END) AS projected_kwh
FROM statement s JOIN meters m ON m.meter_id = s.meter_id
GROUP BY m.account_id, s.period_id
