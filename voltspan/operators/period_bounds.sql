SELECT meter_id, period_id, first_day, last_day, start_utc, end_utc FROM bounds
