SELECT meter_id, CAST(year(local_date) AS INT) AS year, CAST(month(local_date) AS INT) AS month,
    count(DISTINCT local_date) AS days,
    CAST(sum(kwh) AS DECIMAL(18,4)) AS usage_kwh,
    CAST(sum(CAST(kwh AS DECIMAL(38,12)) * CAST(cents AS DECIMAL(20,8)) / 100 * 1.15) AS DOUBLE) AS usage_charge,
    CAST(count(DISTINCT local_date) * 1.337335 AS DOUBLE) AS daily_charge,
    CAST(sum(CAST(kwh AS DECIMAL(38,12)) * CAST(cents AS DECIMAL(20,8)) / 100 * 1.15)
         + count(DISTINCT local_date) * 1.337335 AS DOUBLE) AS total_charge
FROM event_banded GROUP BY meter_id, year(local_date), month(local_date)
