SELECT meter_id, ts_utc, CAST(timezone('Pacific/Auckland', timezone('UTC', ts_utc)) AS TIMESTAMP) AS local_ts
FROM (SELECT meter_id, unnest(generate_series(date_trunc('hour', min(ts_utc) + INTERVAL 3599 SECOND), max(ts_utc), INTERVAL 1 HOUR)) AS ts_utc
      FROM valid GROUP BY meter_id)
