SELECT user_id AS meter_id, date_trunc('hour', ts) AS local_ts,
    CAST(sum(CAST(value AS DECIMAL(18,4))) AS DECIMAL(18,4)) AS usage_kwh
FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
GROUP BY user_id, date_trunc('hour', ts)
