SELECT meter_id, day FROM available
