SELECT meter_id, ts_utc, local_ts, source_file, row_no, usage_kwh, n_same
FROM (SELECT *, count(*) OVER (PARTITION BY meter_id, ts_utc) AS n_same FROM valid)
WHERE n_same > 1
