SELECT account_id, meter_id, source_file, row_no, date, usage, landed_at FROM current_rows
