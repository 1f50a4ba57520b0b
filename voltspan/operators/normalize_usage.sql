SELECT meter_id, source_file, row_no, usage, usage_kwh FROM timed
