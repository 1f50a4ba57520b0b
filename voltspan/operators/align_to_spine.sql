SELECT s.meter_id, s.ts_utc, CAST(timezone('Pacific/Auckland', timezone('UTC', s.ts_utc)) AS TIMESTAMP) AS local_ts,
    v.source_file, v.row_no, v.usage_kwh
FROM (SELECT meter_id, unnest(generate_series(date_trunc('hour', min(ts_utc) + INTERVAL 3599 SECOND), max(ts_utc), INTERVAL 1 HOUR)) AS ts_utc
      FROM valid GROUP BY meter_id) s
LEFT JOIN valid v ON v.meter_id = s.meter_id AND v.ts_utc = s.ts_utc
