SELECT plan_id,
    daily_cents IS NOT NULL AND night_cents IS NOT NULL AND peak_cents IS NOT NULL
        AND off_peak_cents IS NOT NULL AND weekend_cents IS NOT NULL AND tax_rate IS NOT NULL
        AND discount IS NOT NULL AS valid,
    NULLIF(concat_ws(',',
        CASE WHEN daily_cents IS NULL THEN 'daily_cents' END,
        CASE WHEN night_cents IS NULL THEN 'night_cents' END,
        CASE WHEN peak_cents IS NULL THEN 'peak_cents' END,
        CASE WHEN off_peak_cents IS NULL THEN 'off_peak_cents' END,
        CASE WHEN weekend_cents IS NULL THEN 'weekend_cents' END,
        CASE WHEN tax_rate IS NULL THEN 'tax_rate' END,
        CASE WHEN discount IS NULL THEN 'discount' END), '') AS missing
FROM tariff_plans
