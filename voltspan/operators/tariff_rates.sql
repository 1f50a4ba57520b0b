SELECT plan_id, band, rate, daily_rate, discount FROM (
    SELECT plan_id, 'night' AS band, night_rate AS rate, daily_rate, discount FROM rates
    UNION ALL SELECT plan_id, 'weekend', weekend_rate, daily_rate, discount FROM rates
    UNION ALL SELECT plan_id, 'peak', peak_rate, daily_rate, discount FROM rates
    UNION ALL SELECT plan_id, 'off_peak', off_peak_rate, daily_rate, discount FROM rates)
