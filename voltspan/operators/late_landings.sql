WITH files AS (
    SELECT meter_id, source_file, min(local_date) AS day, max(landed_at) AS landed_at
    FROM valid GROUP BY meter_id, source_file
),
ends AS (
    -- local midnight ending the day: the UTC candidate that reads back as 00:00 of the next day
    SELECT *, CASE WHEN timezone('Pacific/Auckland', timezone('UTC', CAST(day + 1 AS TIMESTAMP) - INTERVAL 13 HOUR))
                        = CAST(day + 1 AS TIMESTAMP)
                   THEN CAST(day + 1 AS TIMESTAMP) - INTERVAL 13 HOUR
                   ELSE CAST(day + 1 AS TIMESTAMP) - INTERVAL 12 HOUR END AS day_end
    FROM files
)
SELECT meter_id, source_file, day, landed_at,
    (epoch_us(landed_at) - epoch_us(day_end)) / 3600000000.0 AS hours_late
FROM ends WHERE (epoch_us(landed_at) - epoch_us(day_end)) / 3600000000.0 > 48
