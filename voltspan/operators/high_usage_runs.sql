WITH hours AS (
    SELECT meter_id, ts_utc, max(usage_kwh) AS kwh FROM valid GROUP BY meter_id, ts_utc
),
ranked AS (
    SELECT meter_id, kwh, row_number() OVER (PARTITION BY meter_id ORDER BY kwh) AS nth,
        count(*) OVER (PARTITION BY meter_id) AS n
    FROM hours
),
limits AS (
    SELECT meter_id, kwh AS limit_kwh FROM ranked WHERE nth = (95 * n + 99) // 100
),
high AS (
    SELECT h.meter_id, h.ts_utc, h.kwh, l.limit_kwh,
        h.ts_utc - INTERVAL 1 HOUR * row_number() OVER (PARTITION BY h.meter_id ORDER BY h.ts_utc) AS run
    FROM hours h JOIN limits l USING (meter_id) WHERE h.kwh > l.limit_kwh
)
SELECT meter_id, min(ts_utc) AS start_utc, max(ts_utc) + INTERVAL 1 HOUR AS end_utc, count(*) AS hours,
    sum(kwh) AS usage_kwh, max(kwh) AS max_kwh, limit_kwh
FROM high GROUP BY meter_id, run, limit_kwh
