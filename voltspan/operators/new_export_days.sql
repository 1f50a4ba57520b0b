SELECT a.meter_id, a.day FROM available a
WHERE NOT EXISTS (SELECT 1 FROM manifest f WHERE f.meter_id = a.meter_id AND f.file_date = a.day)
