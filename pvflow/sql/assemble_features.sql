WITH {feeds}
SELECT [irradiation, ambient_temperature, module_temperature, dc_power,
        CAST(hour AS DOUBLE), CAST(day AS DOUBLE), CAST(month AS DOUBLE)] AS features,
       ac_power AS label, date_time, plant_id, source_key, ts
FROM daylight
