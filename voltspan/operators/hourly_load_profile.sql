SELECT meter_id, CASE WHEN isodow(local_ts) >= 6 THEN 'weekend' ELSE 'weekday' END AS day_kind,
    CAST(hour(local_ts) AS INT) AS hour, count(*) AS n_readings, avg(CAST(usage_kwh AS DOUBLE)) AS mean_kwh
FROM valid GROUP BY ALL
