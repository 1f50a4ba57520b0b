SELECT b.meter_id, b.period_id, b.first_day, b.last_day,
    CAST(floor((date_diff('hour', b.start_utc, b.end_utc) + 1) / 24) AS INT) AS days_in_period,
    CAST(CASE WHEN s.first_ts IS NULL OR least(b.end_utc, s.last_ts) < greatest(b.start_utc, s.first_ts) THEN 0
         ELSE floor((date_diff('hour', greatest(b.start_utc, s.first_ts), least(b.end_utc, s.last_ts)) + 1) / 24)
         END AS INT) AS days_complete,
    CAST(greatest(0, floor((date_diff('hour', b.start_utc, b.end_utc) + 1) / 24)
         - CASE WHEN s.first_ts IS NULL OR least(b.end_utc, s.last_ts) < greatest(b.start_utc, s.first_ts) THEN 0
                ELSE floor((date_diff('hour', greatest(b.start_utc, s.first_ts), least(b.end_utc, s.last_ts)) + 1) / 24)
           END) AS INT) AS days_remaining
FROM bounds b LEFT JOIN (SELECT meter_id, min(ts_utc) AS first_ts, max(ts_utc) AS last_ts FROM valid
                         GROUP BY meter_id) s ON s.meter_id = b.meter_id
