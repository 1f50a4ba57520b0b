SELECT meter_id, source_file, row_no, local_ts, ts_utc FROM classified
WHERE local_ts IS NOT NULL AND minute(local_ts) = 0
