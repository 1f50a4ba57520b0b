SELECT meter_id, local_date, count(DISTINCT source_file) AS n_files, count(*) AS n_readings
FROM valid GROUP BY meter_id, local_date HAVING count(DISTINCT source_file) >= 2
