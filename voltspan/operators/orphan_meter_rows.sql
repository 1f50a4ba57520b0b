SELECT c.meter_id, c.account_id, count(*) AS n_rows, count(DISTINCT c.source_file) AS n_files
FROM current_rows c WHERE NOT EXISTS (SELECT 1 FROM meters m WHERE m.meter_id = c.meter_id)
GROUP BY c.meter_id, c.account_id
