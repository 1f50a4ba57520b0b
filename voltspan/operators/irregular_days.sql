SELECT meter_id, local_date, count(*) AS n_readings FROM valid
GROUP BY meter_id, local_date HAVING count(*) <> 24
