SELECT m.meter_id, m.plan_id,
    CASE WHEN m.plan_id IS NULL THEN 'no plan'
         WHEN t.plan_id IS NULL THEN 'unknown plan'
         ELSE 'missing ' || concat_ws(',',
            CASE WHEN t.daily_cents IS NULL THEN 'daily_cents' END,
            CASE WHEN t.night_cents IS NULL THEN 'night_cents' END,
            CASE WHEN t.peak_cents IS NULL THEN 'peak_cents' END,
            CASE WHEN t.off_peak_cents IS NULL THEN 'off_peak_cents' END,
            CASE WHEN t.weekend_cents IS NULL THEN 'weekend_cents' END,
            CASE WHEN t.tax_rate IS NULL THEN 'tax_rate' END,
            CASE WHEN t.discount IS NULL THEN 'discount' END) END AS problem
FROM meters m LEFT JOIN tariff_plans t ON t.plan_id = m.plan_id
WHERE m.plan_id IS NULL OR NOT EXISTS (SELECT 1 FROM rates r WHERE r.plan_id = m.plan_id)
