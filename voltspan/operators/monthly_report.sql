SELECT meter_id, metric, printf('%04d-%02d', year, month) AS label, value FROM monthly_long
UNION ALL
SELECT meter_id, metric, 'avg' AS label, avg(value) AS value FROM monthly_long GROUP BY meter_id, metric
