WITH per_meter AS (
    SELECT meter_id, count(*) AS export_rows, count(*) FILTER (WHERE reason IS NULL) AS valid_readings,
        count(*) FILTER (WHERE reason IS NOT NULL) AS rejected_rows,
        min(ts_utc) FILTER (WHERE reason IS NULL) AS first_ts_utc,
        max(ts_utc) FILTER (WHERE reason IS NULL) AS last_ts_utc
    FROM classified GROUP BY meter_id
),
spine AS (
    SELECT meter_id, unnest(generate_series(date_trunc('hour', min(ts_utc) + INTERVAL 3599 SECOND), max(ts_utc), INTERVAL 1 HOUR)) AS ts_utc
    FROM valid GROUP BY meter_id
),
spine_counts AS (
    SELECT s.meter_id, count(*) AS spine_hours,
        count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM valid v WHERE v.meter_id = s.meter_id
                                                                 AND v.ts_utc = s.ts_utc)) AS missing_hours
    FROM spine s GROUP BY s.meter_id
),
dups AS (
    SELECT meter_id, count(*) AS duplicate_rows
    FROM (SELECT meter_id, count(*) OVER (PARTITION BY meter_id, ts_utc) AS n FROM valid) WHERE n > 1
    GROUP BY meter_id
),
odd AS (
    SELECT meter_id, count(*) AS irregular_days
    FROM (SELECT meter_id, local_date FROM valid GROUP BY ALL HAVING count(*) <> 24) GROUP BY meter_id
)
SELECT p.meter_id, p.export_rows, p.valid_readings, p.rejected_rows,
    coalesce(s.spine_hours, 0) AS spine_hours, coalesce(s.missing_hours, 0) AS missing_hours,
    coalesce(d.duplicate_rows, 0) AS duplicate_rows, coalesce(o.irregular_days, 0) AS irregular_days,
    p.first_ts_utc, p.last_ts_utc
FROM per_meter p LEFT JOIN spine_counts s USING (meter_id) LEFT JOIN dups d USING (meter_id)
    LEFT JOIN odd o USING (meter_id)
