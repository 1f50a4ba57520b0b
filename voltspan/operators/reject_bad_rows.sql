SELECT meter_id, source_file, row_no, date, usage, reason FROM classified WHERE reason IS NOT NULL
