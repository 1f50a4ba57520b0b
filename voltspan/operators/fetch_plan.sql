SELECT a.meter_id, a.day
FROM available a
JOIN marks k ON k.meter_id = a.meter_id
LEFT JOIN (SELECT a2.meter_id, max(a2.day) AS floor_day FROM available a2 JOIN marks k2
           ON k2.meter_id = a2.meter_id WHERE a2.day <= k2.mark AND a2.day <= DATE '2025-07-01'
           GROUP BY a2.meter_id) f ON f.meter_id = a.meter_id
WHERE a.day <= DATE '2025-07-01' AND (f.floor_day IS NULL OR a.day >= f.floor_day)
  AND NOT EXISTS (SELECT 1 FROM manifest h WHERE h.meter_id = a.meter_id AND h.file_date = a.day)
