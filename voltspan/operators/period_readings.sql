SELECT b.meter_id, b.period_id, b.first_day, b.last_day, v.source_file, v.row_no, v.ts_utc, v.usage_kwh
FROM bounds b JOIN valid v ON v.meter_id = b.meter_id AND v.ts_utc BETWEEN b.start_utc AND b.end_utc
