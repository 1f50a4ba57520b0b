WITH finished AS (
    SELECT s.*, b.start_utc, b.end_utc FROM statement s JOIN bounds b ON b.meter_id = s.meter_id
        AND b.period_id = s.period_id AND b.first_day = s.first_day AND b.last_day = s.last_day
    WHERE s.days_remaining = 0 AND s.estimated_bill IS NOT NULL
),
series AS (
    SELECT meter_id, min(ts_utc) AS first_ts FROM valid GROUP BY meter_id
),
day_ends AS (
    SELECT meter_id, local_date, max(ts_utc) AS last_ts FROM valid GROUP BY meter_id, local_date
),
replayed AS (
    SELECT f.meter_id, f.period_id, f.first_day, f.last_day, e.local_date AS as_of_day, f.plan_id,
        f.estimated_bill AS final_bill, f.discount, count(*) AS days,
        CAST(greatest(0, f.days_in_period - floor((date_diff('hour', greatest(f.start_utc, s.first_ts),
            least(f.end_utc, e.last_ts)) + 1) / 24)) AS INT) AS days_remaining,
        CAST(sum(d.usage_charge_x + d.daily_rate) AS DOUBLE) AS total
    FROM finished f JOIN series s ON s.meter_id = f.meter_id
    JOIN day_ends e ON e.meter_id = f.meter_id AND e.local_date BETWEEN f.first_day AND f.last_day
    JOIN priced_days d ON d.meter_id = f.meter_id AND d.local_date BETWEEN f.first_day AND e.local_date
    GROUP BY f.meter_id, f.period_id, f.first_day, f.last_day, e.local_date, f.plan_id, f.estimated_bill,
        f.discount, f.days_in_period, f.start_utc, f.end_utc, s.first_ts, e.last_ts
)
SELECT meter_id, period_id, first_day, last_day, as_of_day, plan_id, days_remaining,
    (total + total / days * days_remaining) * (1 - CAST(discount AS DOUBLE)) AS estimated_bill, final_bill
FROM replayed
