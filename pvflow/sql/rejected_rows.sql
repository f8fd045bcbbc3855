WITH {feeds}
SELECT date_time, plant_id, source_key, ac_power, irradiation,
       CASE WHEN NOT weather_matched THEN 'no_weather'
            WHEN irradiation IS NULL OR isnan(irradiation) THEN 'missing_irradiation'
            ELSE 'missing_target' END AS reason
FROM raw_flagged
WHERE ac_power IS NULL OR isnan(ac_power) OR irradiation IS NULL OR isnan(irradiation)
