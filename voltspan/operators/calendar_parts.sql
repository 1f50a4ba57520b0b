SELECT meter_id, source_file, row_no, local_ts, local_date, CAST(year(local_ts) AS INT) AS year,
    CAST(month(local_ts) AS INT) AS month, CAST(day(local_ts) AS INT) AS day,
    CAST(dayofyear(local_ts) AS INT) AS day_of_year, CAST(isodow(local_ts) - 1 AS INT) AS weekday,
    CAST(hour(local_ts) AS INT) AS hour
FROM valid
