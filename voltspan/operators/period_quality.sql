WITH spans AS (
    SELECT meter_id, min(ts_utc) AS first_ts, max(ts_utc) AS last_ts FROM valid GROUP BY meter_id
),
inside AS (
    SELECT b.meter_id, b.period_id, b.first_day, b.last_day, v.ts_utc, v.local_date, v.source_file
    FROM bounds b JOIN valid v ON v.meter_id = b.meter_id AND v.ts_utc BETWEEN b.start_utc AND b.end_utc
),
agg AS (
    SELECT meter_id, period_id, first_day, last_day, count(*) AS n_readings,
        count(DISTINCT ts_utc) AS instants FROM inside GROUP BY ALL
),
dups AS (
    SELECT meter_id, period_id, first_day, last_day, sum(n) AS duplicate_rows
    FROM (SELECT meter_id, period_id, first_day, last_day, ts_utc, count(*) AS n FROM inside GROUP BY ALL)
    WHERE n > 1 GROUP BY ALL
),
redays AS (
    SELECT meter_id, period_id, first_day, last_day, count(*) AS reexported_days
    FROM (SELECT meter_id, period_id, first_day, last_day, local_date FROM inside GROUP BY ALL
          HAVING count(DISTINCT source_file) >= 2) GROUP BY ALL
),
expected AS (
    SELECT b.meter_id, b.period_id, b.first_day, b.last_day,
        CASE WHEN s.first_ts IS NOT NULL AND least(b.end_utc, s.last_ts) >= greatest(b.start_utc, s.first_ts)
             THEN date_diff('hour', greatest(b.start_utc, s.first_ts), least(b.end_utc, s.last_ts)) + 1
             ELSE 0 END AS expected_hours
    FROM bounds b LEFT JOIN spans s ON s.meter_id = b.meter_id
)
SELECT e.meter_id, e.period_id, e.first_day, e.last_day, coalesce(a.n_readings, 0) AS n_readings,
    e.expected_hours, e.expected_hours - coalesce(a.instants, 0) AS missing_hours,
    coalesce(d.duplicate_rows, 0) AS duplicate_rows, coalesce(r.reexported_days, 0) AS reexported_days,
    e.expected_hours - coalesce(a.instants, 0) = 0 AND coalesce(d.duplicate_rows, 0) = 0 AS complete
FROM expected e
LEFT JOIN agg a USING (meter_id, period_id, first_day, last_day)
LEFT JOIN dups d USING (meter_id, period_id, first_day, last_day)
LEFT JOIN redays r USING (meter_id, period_id, first_day, last_day)
