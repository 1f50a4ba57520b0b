SELECT meter_id, ts_utc, local_ts, source_file, row_no, usage_kwh FROM valid ORDER BY meter_id, ts_utc
