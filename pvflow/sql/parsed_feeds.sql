gen_typed AS (
    SELECT g.date_time AS text_time, g.plant_id, g.source_key, g.dc_power, g.ac_power,
           g.daily_yield, g.total_yield, g.received_at,
           CASE p.gen_time_format
               WHEN 'dd-MM-yyyy HH:mm' THEN strptime(g.date_time, '%d-%m-%Y %H:%M')
               WHEN 'yyyy-MM-dd HH:mm:ss' THEN strptime(g.date_time, '%Y-%m-%d %H:%M:%S')
           END AS ts
    FROM generation g LEFT JOIN plants p ON g.plant_id = p.plant_id
),
gen_parsed AS (
    SELECT strftime(ts, '%Y-%m-%d %H:%M:%S') AS date_time, plant_id, source_key, dc_power, ac_power,
           daily_yield, total_yield, received_at, ts,
           CAST(hour(ts) AS INTEGER) AS hour, CAST(day(ts) AS INTEGER) AS day,
           CAST(month(ts) AS INTEGER) AS month
    FROM gen_typed
),
wea_typed AS (
    SELECT w.date_time AS text_time, w.plant_id, w.source_key, w.ambient_temperature,
           w.module_temperature, w.irradiation, w.received_at,
           CASE p.weather_time_format
               WHEN 'dd-MM-yyyy HH:mm' THEN strptime(w.date_time, '%d-%m-%Y %H:%M')
               WHEN 'yyyy-MM-dd HH:mm:ss' THEN strptime(w.date_time, '%Y-%m-%d %H:%M:%S')
           END AS ts
    FROM weather w LEFT JOIN plants p ON w.plant_id = p.plant_id
),
wea_parsed AS (
    SELECT strftime(ts, '%Y-%m-%d %H:%M:%S') AS date_time, plant_id, source_key, ambient_temperature,
           module_temperature, irradiation, received_at, ts,
           CAST(hour(ts) AS INTEGER) AS hour, CAST(day(ts) AS INTEGER) AS day,
           CAST(month(ts) AS INTEGER) AS month
    FROM wea_typed
),
raw_flagged AS (
    SELECT g.date_time, g.plant_id, g.source_key, g.dc_power, g.ac_power, g.daily_yield, g.total_yield,
           g.received_at, g.ts, g.hour, g.day, g.month,
           w.ambient_temperature, w.module_temperature, w.irradiation,
           (w.ts IS NOT NULL) AS weather_matched
    FROM gen_parsed g LEFT JOIN wea_parsed w ON g.ts = w.ts AND g.plant_id = w.plant_id
),
clean AS (
    SELECT date_time, plant_id, source_key, ac_power, dc_power, ambient_temperature, module_temperature,
           irradiation, hour, day, month
    FROM raw_flagged
    WHERE ac_power IS NOT NULL AND NOT isnan(ac_power)
      AND irradiation IS NOT NULL AND NOT isnan(irradiation)
),
daylight AS (
    SELECT *, strptime(date_time, '%Y-%m-%d %H:%M:%S') AS ts FROM clean WHERE irradiation > 0
)
