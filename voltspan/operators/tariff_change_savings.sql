WITH plan_months AS (
    SELECT v.meter_id, CAST(year(v.local_date) AS INT) AS year, CAST(month(v.local_date) AS INT) AS month,
        r.plan_id, m.plan_id AS current_plan,
        CAST(sum(CAST(v.usage_kwh AS DECIMAL(38,12)) * CASE v.band WHEN 'night' THEN r.night_rate
            WHEN 'weekend' THEN r.weekend_rate WHEN 'peak' THEN r.peak_rate ELSE r.off_peak_rate END)
            + count(DISTINCT v.local_date) * any_value(r.daily_rate) AS DOUBLE)
            * (1 - CAST(any_value(r.discount) AS DOUBLE)) AS plan_bill
    FROM valid v JOIN meters m ON m.meter_id = v.meter_id
    JOIN rates own ON own.plan_id = m.plan_id CROSS JOIN rates r
    GROUP BY ALL
),
both_bills AS (
    SELECT p.*, c.plan_bill AS current_bill FROM plan_months p JOIN plan_months c
        ON c.meter_id = p.meter_id AND c.year = p.year AND c.month = p.month AND c.plan_id = p.current_plan
)
SELECT a.meter_id, a.year, a.month, a.plan_id, a.current_plan, a.current_bill, a.plan_bill,
    CAST(count(*) AS INT) AS rolling_months, sum(b.current_bill) AS rolling_current_bill,
    sum(b.plan_bill) AS rolling_plan_bill, sum(b.current_bill) - sum(b.plan_bill) AS rolling_saving
FROM both_bills a JOIN both_bills b ON b.meter_id = a.meter_id AND b.plan_id = a.plan_id
    AND (a.year * 12 + a.month) - (b.year * 12 + b.month) BETWEEN 0 AND 11
GROUP BY a.meter_id, a.year, a.month, a.plan_id, a.current_plan, a.current_bill, a.plan_bill
