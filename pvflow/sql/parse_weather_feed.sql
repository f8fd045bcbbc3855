WITH {feeds}
SELECT date_time, plant_id, source_key, ambient_temperature, module_temperature, irradiation, received_at,
       ts, hour, day, month
FROM wea_parsed
