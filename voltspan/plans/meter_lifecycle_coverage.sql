WITH held AS (
    SELECT meter_id, file_date AS day FROM manifest UNION SELECT meter_id, local_date FROM valid
),
spans AS (
    SELECT m.meter_id, coalesce(any_value(m.installed_on), min(h.day)) AS service_from,
        coalesce(any_value(m.removed_on) - 1, max(h.day)) AS service_to
    FROM meters m LEFT JOIN held h ON h.meter_id = m.meter_id GROUP BY m.meter_id
)
SELECT s.meter_id, CAST(service_from AS DATE) AS service_from, CAST(service_to AS DATE) AS service_to,
    greatest(coalesce(date_diff('day', service_from, service_to) + 1, 0), 0) AS service_days,
    count(h.day) AS held_days,
    greatest(coalesce(date_diff('day', service_from, service_to) + 1, 0), 0) - count(h.day) AS missing_days,
    min(h.day) AS first_held, max(h.day) AS last_held
FROM spans s LEFT JOIN held h ON h.meter_id = s.meter_id AND h.day BETWEEN s.service_from AND s.service_to
GROUP BY s.meter_id, service_from, service_to
