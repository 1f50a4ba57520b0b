SELECT meter_id, source_file, row_no, date, local_ts FROM timed
