SELECT meter_id, local_date, count(*) AS n_readings,
    count(*) FILTER (WHERE band = 'night') AS n_night,
    count(*) FILTER (WHERE band = 'weekend') AS n_weekend,
    count(*) FILTER (WHERE band = 'peak') AS n_peak,
    count(*) FILTER (WHERE band = 'off_peak') AS n_off_peak
FROM valid GROUP BY meter_id, local_date
