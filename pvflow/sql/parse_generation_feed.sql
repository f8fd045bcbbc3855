WITH {feeds}
SELECT date_time, plant_id, source_key, dc_power, ac_power, daily_yield, total_yield, received_at, ts,
       hour, day, month
FROM gen_parsed
