WITH dated AS (
    SELECT b.meter_id, b.period_id, b.first_day, b.last_day,
        greatest(b.start_utc, s.first_ts) AS lo, least(b.end_utc, s.last_ts) AS hi, s.first_ts,
        unnest(generate_series(b.first_day, b.last_day, INTERVAL 1 DAY)) AS d
    FROM bounds b LEFT JOIN (SELECT meter_id, min(ts_utc) AS first_ts, max(ts_utc) AS last_ts
                             FROM valid GROUP BY meter_id) s ON s.meter_id = b.meter_id
),
eleven AS (
    -- the instant of local 23:00 on each date: the UTC candidate that reads back as 23:00
    SELECT *, CASE WHEN timezone('Pacific/Auckland', timezone('UTC', CAST(d AS TIMESTAMP) + INTERVAL 10 HOUR))
                        = CAST(d AS TIMESTAMP) + INTERVAL 23 HOUR
                   THEN CAST(d AS TIMESTAMP) + INTERVAL 10 HOUR
                   ELSE CAST(d AS TIMESTAMP) + INTERVAL 11 HOUR END AS t23
    FROM dated
)
SELECT meter_id, period_id, first_day, last_day, CAST(count(*) AS INT) AS days_in_period,
    CAST(count(*) FILTER (WHERE first_ts IS NOT NULL AND t23 BETWEEN lo AND hi) AS INT) AS days_complete,
    CAST(greatest(0, count(*) - count(*) FILTER (WHERE first_ts IS NOT NULL AND t23 BETWEEN lo AND hi))
         AS INT) AS days_remaining
FROM eleven GROUP BY meter_id, period_id, first_day, last_day
