WITH charged AS (
    SELECT b.meter_id, b.period_id, b.first_day, b.last_day, m.plan_id, r.discount, r.daily_rate,
        v.local_date, hour(v.local_ts) AS hour, isodow(v.local_ts) = 7 AS sunday,
        CAST(v.usage_kwh AS DECIMAL(38,12)) * CASE v.band WHEN 'night' THEN r.night_rate
            WHEN 'weekend' THEN r.weekend_rate WHEN 'peak' THEN r.peak_rate ELSE r.off_peak_rate END AS charge
    FROM bounds b JOIN valid v ON v.meter_id = b.meter_id AND v.ts_utc BETWEEN b.start_utc AND b.end_utc
    JOIN meters m ON m.meter_id = b.meter_id JOIN rates r ON r.plan_id = m.plan_id
),
hours AS (
    SELECT meter_id, period_id, first_day, last_day, hour, sum(charge) AS charge,
        row_number() OVER (PARTITION BY meter_id, period_id, first_day, last_day
                           ORDER BY sum(charge) DESC, hour) AS place
    FROM charged WHERE NOT sunday GROUP BY meter_id, period_id, first_day, last_day, hour
),
bills AS (
    SELECT meter_id, period_id, first_day, last_day, plan_id, 1 - CAST(any_value(discount) AS DOUBLE) AS paid,
        CAST(coalesce(sum(charge) FILTER (sunday), 0) AS DOUBLE) AS sundays,
        CAST(sum(charge) + count(DISTINCT local_date) * any_value(daily_rate) AS DOUBLE) AS total
    FROM charged GROUP BY meter_id, period_id, first_day, last_day, plan_id
)
SELECT b.meter_id, b.period_id, b.first_day, b.last_day, b.plan_id, CAST(h.hour AS INT) AS free_hour,
    coalesce(CAST(h.charge AS DOUBLE), 0) * paid AS hour_saving, sundays * paid AS sunday_saving,
    total * paid AS bill, (total - sundays - coalesce(CAST(h.charge AS DOUBLE), 0)) * paid AS bill_with_offer
FROM bills b LEFT JOIN hours h ON h.meter_id = b.meter_id AND h.period_id = b.period_id
    AND h.first_day = b.first_day AND h.last_day = b.last_day AND h.place = 1
