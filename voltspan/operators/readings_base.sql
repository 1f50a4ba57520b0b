-- Shared steps: current export rows, parsed text, UTC placement, valid readings.
-- Placement starts from the two UTC candidates of a Pacific/Auckland wall time
-- (12 or 13 hours earlier) and keeps those that read back as the same wall time.
current_rows AS (
    SELECT DISTINCT account_id, meter_id, source_file, row_no, date, usage, landed_at
    FROM (SELECT *, max(landed_at) OVER (PARTITION BY meter_id, source_file) AS latest
          FROM usage_exports)
    WHERE landed_at = latest
),
time_parts AS (
    SELECT *,
        regexp_full_match(coalesce(date, ''),
            '(\d{1,2}):(\d{2})([AaPp][Mm]) (\d{1,2})(st|nd|rd|th)? ([A-Za-z]+) (\d{4})') AS t_ok,
        regexp_extract(date,
            '^(\d{1,2}):(\d{2})([AaPp][Mm]) (\d{1,2})(st|nd|rd|th)? ([A-Za-z]+) (\d{4})$',
            ['h', 'mi', 'ap', 'd', 'sfx', 'mon', 'y']) AS tp
    FROM current_rows
),
timed AS (
    SELECT account_id, meter_id, source_file, row_no, date, usage, landed_at,
        CASE WHEN t_ok
              AND TRY_CAST(tp.h AS INT) BETWEEN 1 AND 12
              AND TRY_CAST(tp.mi AS INT) BETWEEN 0 AND 59
              AND list_position(['january','february','march','april','may','june','july',
                                 'august','september','october','november','december'],
                                lower(tp.mon)) > 0
        THEN try_strptime(printf('%s-%02d-%02d %02d:%s',
                 tp.y,
                 list_position(['january','february','march','april','may','june','july',
                                'august','september','october','november','december'],
                               lower(tp.mon)),
                 TRY_CAST(tp.d AS INT),
                 TRY_CAST(tp.h AS INT) % 12 + CASE WHEN upper(tp.ap) = 'PM' THEN 12 ELSE 0 END,
                 tp.mi), '%Y-%m-%d %H:%M')
        END AS local_ts,
        CASE WHEN regexp_full_match(coalesce(usage, ''), '-?\d+(\.\d{1,4})? kWh')
             THEN TRY_CAST(regexp_extract(usage, '^(-?\d+(?:\.\d{1,4})?) kWh$', 1) AS DECIMAL(18,4))
        END AS usage_kwh
    FROM time_parts
),
candidates AS (
    SELECT *,
        local_ts - INTERVAL 13 HOUR AS u13,
        local_ts - INTERVAL 12 HOUR AS u12
    FROM timed
),
checked AS (
    SELECT *,
        timezone('Pacific/Auckland', timezone('UTC', u13)) = local_ts AS ok13,
        timezone('Pacific/Auckland', timezone('UTC', u12)) = local_ts AS ok12,
        local_ts IS NOT NULL AND minute(local_ts) = 0 AS on_grid
    FROM candidates
),
placed AS (
    SELECT *,
        count(*) OVER (PARTITION BY meter_id, source_file, local_ts) AS n_wall,
        row_number() OVER (PARTITION BY meter_id, source_file, local_ts ORDER BY row_no) AS k_wall
    FROM checked
),
classified AS (
    SELECT account_id, meter_id, source_file, row_no, date, usage, landed_at, local_ts, usage_kwh,
        CASE WHEN NOT on_grid THEN NULL
             WHEN ok13 AND ok12 THEN CASE WHEN n_wall = 2 AND k_wall = 1 THEN u13
                                          WHEN n_wall = 2 AND k_wall = 2 THEN u12 END
             WHEN ok13 THEN u13
             WHEN ok12 THEN u12
        END AS ts_utc,
        CASE WHEN local_ts IS NULL THEN 'bad_date'
             WHEN minute(local_ts) <> 0 THEN 'off_grid'
             WHEN NOT ok13 AND NOT ok12 THEN 'skipped_hour'
             WHEN ok13 AND ok12 AND n_wall <> 2 THEN 'ambiguous'
             WHEN usage_kwh IS NULL THEN 'bad_usage'
        END AS reason
    FROM placed
),
valid AS (
    SELECT *, CAST(local_ts AS DATE) AS local_date,
        CASE WHEN hour(local_ts) < 7 OR hour(local_ts) >= 21 THEN 'night'
             WHEN isodow(local_ts) >= 6 THEN 'weekend'
             WHEN hour(local_ts) IN (7, 8, 17, 18, 19, 20) THEN 'peak'
             ELSE 'off_peak' END AS band
    FROM classified WHERE reason IS NULL
),
rates AS (
    SELECT plan_id,
        CAST(CAST(night_cents AS DECIMAL(20,8)) / 100 * (1 + tax_rate) AS DECIMAL(12,8)) AS night_rate,
        CAST(CAST(weekend_cents AS DECIMAL(20,8)) / 100 * (1 + tax_rate) AS DECIMAL(12,8)) AS weekend_rate,
        CAST(CAST(peak_cents AS DECIMAL(20,8)) / 100 * (1 + tax_rate) AS DECIMAL(12,8)) AS peak_rate,
        CAST(CAST(off_peak_cents AS DECIMAL(20,8)) / 100 * (1 + tax_rate) AS DECIMAL(12,8)) AS off_peak_rate,
        CAST(CAST(daily_cents AS DECIMAL(20,8)) / 100 * (1 + tax_rate) AS DECIMAL(12,8)) AS daily_rate,
        discount
    FROM tariff_plans
    WHERE daily_cents IS NOT NULL AND night_cents IS NOT NULL AND peak_cents IS NOT NULL
      AND off_peak_cents IS NOT NULL AND weekend_cents IS NOT NULL AND tax_rate IS NOT NULL
      AND discount IS NOT NULL
),
priced_days AS (
    SELECT v.meter_id, v.local_date, m.plan_id, count(*) AS n_readings,
        sum(v.usage_kwh) AS usage_kwh,
        sum(CASE WHEN band = 'night' THEN usage_kwh ELSE 0 END) AS night_kwh,
        sum(CASE WHEN band = 'weekend' THEN usage_kwh ELSE 0 END) AS weekend_kwh,
        sum(CASE WHEN band = 'peak' THEN usage_kwh ELSE 0 END) AS peak_kwh,
        sum(CASE WHEN band = 'off_peak' THEN usage_kwh ELSE 0 END) AS off_peak_kwh,
        sum(CAST(v.usage_kwh AS DECIMAL(38,12)) * CASE band WHEN 'night' THEN r.night_rate
            WHEN 'weekend' THEN r.weekend_rate WHEN 'peak' THEN r.peak_rate ELSE r.off_peak_rate END)
            AS usage_charge_x,
        any_value(r.daily_rate) AS daily_rate
    FROM valid v JOIN meters m ON m.meter_id = v.meter_id JOIN rates r ON r.plan_id = m.plan_id
    GROUP BY v.meter_id, v.local_date, m.plan_id
),
-- Download planning: days held per meter, days available, and marks as of 2025-07-01.
manifest_parts AS (
    SELECT regexp_extract(path, '^account_id=(\d+)/meter_id=(\d+)/([^/]+)$', ['a', 'm', 'name']) AS p
    FROM download_listing
    WHERE regexp_full_match(path, 'account_id=\d+/meter_id=\d+/[^/]+')
),
manifest_dated AS (
    SELECT TRY_CAST(p.m AS BIGINT) AS meter_id, p.name AS source_file,
        regexp_extract(p.name, ' to 11[_ ]59PM (\d{1,2})(st|nd|rd|th)? ([A-Za-z]+) (\d{4})\.csv$',
                       ['d', 'sfx', 'mon', 'y']) AS q,
        regexp_matches(p.name, ' to 11[_ ]59PM (\d{1,2})(st|nd|rd|th)? ([A-Za-z]+) (\d{4})\.csv$') AS ok
    FROM manifest_parts
),
manifest AS (
    SELECT meter_id, source_file,
    CAST(try_strptime(printf('%s-%02d-%02d', q.y,
        list_position(['january','february','march','april','may','june','july','august',
                       'september','october','november','december'], lower(q.mon)),
        TRY_CAST(q.d AS INT)), '%Y-%m-%d') AS DATE) AS file_date
FROM manifest_dated
WHERE ok AND meter_id IS NOT NULL
  AND list_position(['january','february','march','april','may','june','july','august',
                     'september','october','november','december'], lower(q.mon)) > 0
  AND try_strptime(printf('%s-%02d-%02d', q.y,
        list_position(['january','february','march','april','may','june','july','august',
                       'september','october','november','december'], lower(q.mon)),
        TRY_CAST(q.d AS INT)), '%Y-%m-%d') IS NOT NULL
),
available AS (
    SELECT DISTINCT meter_id, day FROM portal_days WHERE has_data
),
marks AS (
SELECT m.meter_id, h.newest_held,
    greatest(coalesce(h.newest_held, DATE '2024-07-01'), DATE '2024-07-01') AS mark
FROM meters m LEFT JOIN (SELECT meter_id, max(file_date) AS newest_held FROM manifest GROUP BY meter_id) h
    ON h.meter_id = m.meter_id
),
-- Billing periods: distinct, not inverted, with inclusive UTC bounds.
bounds AS (
SELECT meter_id, period_id, first_day, last_day,
    -- the instant of a local wall time: the UTC candidate (12 or 13 hours earlier) that reads back as it
    CASE WHEN timezone('Pacific/Auckland', timezone('UTC', CAST(first_day AS TIMESTAMP) - INTERVAL 13 HOUR))
              = CAST(first_day AS TIMESTAMP)
         THEN CAST(first_day AS TIMESTAMP) - INTERVAL 13 HOUR
         ELSE CAST(first_day AS TIMESTAMP) - INTERVAL 12 HOUR END AS start_utc,
    CASE WHEN timezone('Pacific/Auckland', timezone('UTC', CAST(last_day AS TIMESTAMP) + INTERVAL 10 HOUR))
              = CAST(last_day AS TIMESTAMP) + INTERVAL 23 HOUR
         THEN CAST(last_day AS TIMESTAMP) + INTERVAL 10 HOUR
         ELSE CAST(last_day AS TIMESTAMP) + INTERVAL 11 HOUR END AS end_utc
FROM (SELECT DISTINCT meter_id, period_id, first_day, last_day FROM billing_periods
      WHERE first_day <= last_day)
),
-- Hourly readings derived from events, with the default tariff's cents per kWh.
event_readings AS (
    SELECT user_id AS meter_id, date_trunc('hour', ts) AS local_ts,
        coalesce(sum(CAST(value AS DECIMAL(18,4))), 0) AS kwh
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY user_id, date_trunc('hour', ts)
),
event_banded AS (
    SELECT *, CAST(local_ts AS DATE) AS local_date,
        CASE WHEN hour(local_ts) < 7 OR hour(local_ts) >= 21 THEN 11.12
             WHEN isodow(local_ts) >= 6 THEN 11.12
             ELSE 23.32 END AS cents
    FROM event_readings
)
,
-- Billing periods: valid readings of each period (a range join on the bounds), per local date.
period_dates AS (
    SELECT b.meter_id, b.period_id, b.first_day, b.last_day, v.local_date,
        count(*) AS n, sum(v.usage_kwh) AS kwh,
        sum(CASE WHEN v.band = 'night' THEN v.usage_kwh ELSE 0 END) AS night_kwh,
        sum(CASE WHEN v.band = 'weekend' THEN v.usage_kwh ELSE 0 END) AS weekend_kwh,
        sum(CASE WHEN v.band = 'peak' THEN v.usage_kwh ELSE 0 END) AS peak_kwh,
        sum(CASE WHEN v.band = 'off_peak' THEN v.usage_kwh ELSE 0 END) AS off_peak_kwh
    FROM bounds b JOIN valid v ON v.meter_id = b.meter_id AND v.ts_utc BETWEEN b.start_utc AND b.end_utc
    GROUP BY b.meter_id, b.period_id, b.first_day, b.last_day, v.local_date
),
period_sums AS (
    SELECT b.meter_id, b.period_id, b.first_day, b.last_day,
        coalesce(sum(d.n), 0) AS n_readings, count(d.local_date) AS days_with_data,
        coalesce(sum(d.kwh), 0) AS usage_kwh, coalesce(sum(d.night_kwh), 0) AS night_kwh,
        coalesce(sum(d.weekend_kwh), 0) AS weekend_kwh, coalesce(sum(d.peak_kwh), 0) AS peak_kwh,
        coalesce(sum(d.off_peak_kwh), 0) AS off_peak_kwh
    FROM bounds b LEFT JOIN period_dates d
        ON d.meter_id = b.meter_id AND d.period_id = b.period_id AND d.first_day = b.first_day
       AND d.last_day = b.last_day
    GROUP BY b.meter_id, b.period_id, b.first_day, b.last_day
),
progress AS (
SELECT b.meter_id, b.period_id, b.first_day, b.last_day,
    CAST(floor((date_diff('hour', b.start_utc, b.end_utc) + 1) / 24) AS INT) AS days_in_period,
    CAST(CASE WHEN s.first_ts IS NULL OR least(b.end_utc, s.last_ts) < greatest(b.start_utc, s.first_ts) THEN 0
         ELSE floor((date_diff('hour', greatest(b.start_utc, s.first_ts), least(b.end_utc, s.last_ts)) + 1) / 24)
         END AS INT) AS days_complete,
    CAST(greatest(0, floor((date_diff('hour', b.start_utc, b.end_utc) + 1) / 24)
         - CASE WHEN s.first_ts IS NULL OR least(b.end_utc, s.last_ts) < greatest(b.start_utc, s.first_ts) THEN 0
                ELSE floor((date_diff('hour', greatest(b.start_utc, s.first_ts), least(b.end_utc, s.last_ts)) + 1) / 24)
           END) AS INT) AS days_remaining
FROM bounds b LEFT JOIN (SELECT meter_id, min(ts_utc) AS first_ts, max(ts_utc) AS last_ts FROM valid
                         GROUP BY meter_id) s ON s.meter_id = b.meter_id
),
-- Every valid period priced under every valid plan.
plan_bills AS (
    SELECT s.*, r.plan_id, r.discount, p.days_in_period, p.days_complete, p.days_remaining,
        CAST(s.night_kwh AS DECIMAL(38,12)) * r.night_rate
          + CAST(s.weekend_kwh AS DECIMAL(38,12)) * r.weekend_rate
          + CAST(s.peak_kwh AS DECIMAL(38,12)) * r.peak_rate
          + CAST(s.off_peak_kwh AS DECIMAL(38,12)) * r.off_peak_rate AS usage_charge_x,
        s.days_with_data * r.daily_rate AS daily_charge_x
    FROM period_sums s CROSS JOIN rates r
    JOIN progress p ON p.meter_id = s.meter_id AND p.period_id = s.period_id
       AND p.first_day = s.first_day AND p.last_day = s.last_day
),
plan_estimates AS (
    SELECT *, CAST(usage_charge_x + daily_charge_x AS DOUBLE) AS total_d,
        CASE WHEN days_with_data > 0 THEN
            (CAST(usage_charge_x + daily_charge_x AS DOUBLE)
             + CAST(usage_charge_x + daily_charge_x AS DOUBLE) / days_with_data * days_remaining)
            * (1 - CAST(discount AS DOUBLE)) END AS estimated_bill
    FROM plan_bills
),
-- The statement: each period on its meter's own plan.
statement AS (
    SELECT e.* FROM plan_estimates e JOIN meters m ON m.meter_id = e.meter_id AND m.plan_id = e.plan_id
),
-- Monthly figures per meter: the nine measures, days with data and the five shares, as doubles.
monthly AS (
    SELECT meter_id, year, month,
        CAST(usage_kwh AS DOUBLE) AS usage_kwh, CAST(night_kwh AS DOUBLE) AS night_kwh,
        CAST(weekend_kwh AS DOUBLE) AS weekend_kwh, CAST(peak_kwh AS DOUBLE) AS peak_kwh,
        CAST(off_peak_kwh AS DOUBLE) AS off_peak_kwh, CAST(peak_kwh + off_peak_kwh AS DOUBLE) AS weekday_kwh,
        CAST(usage_charge_x AS DOUBLE) AS usage_charge, CAST(daily_charge_x AS DOUBLE) AS daily_charge,
        CAST(usage_charge_x + daily_charge_x AS DOUBLE) AS total_charge, CAST(days AS DOUBLE) AS days,
        CASE WHEN usage_kwh <> 0 THEN 100.0 * CAST(night_kwh AS DOUBLE) / CAST(usage_kwh AS DOUBLE) END AS night_perc,
        CASE WHEN usage_kwh <> 0 THEN 100.0 * CAST(weekend_kwh AS DOUBLE) / CAST(usage_kwh AS DOUBLE) END AS weekend_perc,
        CASE WHEN usage_kwh <> 0 THEN 100.0 * CAST(peak_kwh + off_peak_kwh AS DOUBLE) / CAST(usage_kwh AS DOUBLE) END AS weekday_perc,
        CASE WHEN usage_kwh <> 0 THEN 100.0 * CAST(off_peak_kwh AS DOUBLE) / CAST(usage_kwh AS DOUBLE) END AS off_peak_perc,
        CASE WHEN usage_kwh <> 0 THEN 100.0 * CAST(peak_kwh AS DOUBLE) / CAST(usage_kwh AS DOUBLE) END AS peak_perc
    FROM (SELECT meter_id, CAST(year(local_date) AS INT) AS year, CAST(month(local_date) AS INT) AS month,
              count(*) AS days, sum(usage_kwh) AS usage_kwh, sum(night_kwh) AS night_kwh,
              sum(weekend_kwh) AS weekend_kwh, sum(peak_kwh) AS peak_kwh, sum(off_peak_kwh) AS off_peak_kwh,
              sum(usage_charge_x) AS usage_charge_x, sum(daily_rate) AS daily_charge_x
          FROM priced_days GROUP BY meter_id, year(local_date), month(local_date))
),
monthly_long AS (
    SELECT * FROM monthly UNPIVOT INCLUDE NULLS (value FOR metric IN (
        usage_kwh, night_kwh, weekend_kwh, peak_kwh, off_peak_kwh, weekday_kwh, usage_charge,
        daily_charge, total_charge, days, night_perc, weekend_perc, weekday_perc, off_peak_perc,
        peak_perc))
)
