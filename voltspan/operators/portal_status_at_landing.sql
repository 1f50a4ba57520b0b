WITH files AS (
    SELECT meter_id, source_file, min(CAST(local_ts AS DATE)) FILTER (WHERE reason IS NULL) AS day,
        max(landed_at) AS landed_at
    FROM classified GROUP BY meter_id, source_file
),
latest AS (
    SELECT f.meter_id, f.source_file, arg_max(c, (c.checked_at, c.day)) AS c
    FROM files f JOIN portal_days c ON c.meter_id = f.meter_id AND c.checked_at <= f.landed_at GROUP BY ALL
),
own AS (
    SELECT f.meter_id, f.source_file, arg_max(c, c.checked_at) AS c
    FROM files f JOIN portal_days c ON c.meter_id = f.meter_id AND c.day = f.day AND c.checked_at <= f.landed_at
    GROUP BY ALL
)
SELECT f.meter_id, f.source_file, f.day, f.landed_at, l.c.checked_at AS checked_at, l.c.day AS checked_day,
    l.c.has_data AS had_data, o.c.checked_at AS day_checked_at, o.c.has_data AS day_had_data
FROM files f LEFT JOIN latest l USING (meter_id, source_file) LEFT JOIN own o USING (meter_id, source_file)
