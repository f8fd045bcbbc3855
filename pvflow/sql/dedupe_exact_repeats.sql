SELECT DISTINCT date_time, plant_id, source_key, dc_power, ac_power, daily_yield, total_yield, received_at
FROM generation
