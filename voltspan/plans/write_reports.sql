WITH spine AS (
    SELECT v.meter_id, unnest(generate_series(date_trunc('hour', min(v.ts_utc) + INTERVAL 3599 SECOND), max(v.ts_utc), INTERVAL 1 HOUR)) AS ts_utc
    FROM valid v JOIN meters m ON m.meter_id = v.meter_id JOIN rates r ON r.plan_id = m.plan_id
    GROUP BY v.meter_id
)
SELECT 'hourly' AS report, count(*) AS rows
FROM spine s LEFT JOIN valid v ON v.meter_id = s.meter_id AND v.ts_utc = s.ts_utc
UNION ALL SELECT 'daily', count(*) FROM priced_days
UNION ALL SELECT 'monthly', count(*) FROM (SELECT DISTINCT meter_id, metric FROM monthly_long)
