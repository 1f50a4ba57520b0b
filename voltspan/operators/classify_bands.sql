SELECT meter_id, source_file, row_no, local_ts,
    hour(local_ts) < 7 OR hour(local_ts) >= 21 AS night, isodow(local_ts) >= 6 AS weekend,
    hour(local_ts) IN (7, 8, 17, 18, 19, 20) AS peak, hour(local_ts) BETWEEN 9 AND 16 AS off_peak, band
FROM valid
