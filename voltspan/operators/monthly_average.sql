SELECT meter_id, metric, avg(value) AS avg FROM monthly_long GROUP BY meter_id, metric
