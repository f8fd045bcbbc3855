WITH {feeds},
g AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY plant_id, source_key, ts
            ORDER BY received_at DESC, ac_power DESC NULLS LAST, dc_power DESC NULLS LAST,
                     daily_yield DESC NULLS LAST, total_yield DESC NULLS LAST) AS rn
        FROM gen_parsed) WHERE rn = 1
),
w AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY plant_id, ts
            ORDER BY received_at DESC, irradiation DESC NULLS LAST, ambient_temperature DESC NULLS LAST,
                     module_temperature DESC NULLS LAST) AS rn
        FROM wea_parsed) WHERE rn = 1
)
SELECT g.date_time, g.plant_id, g.source_key, g.ac_power, g.dc_power, w.ambient_temperature,
       w.module_temperature, w.irradiation, g.hour, g.day, g.month
FROM g JOIN w ON g.ts = w.ts AND g.plant_id = w.plant_id
WHERE g.ac_power IS NOT NULL AND NOT isnan(g.ac_power) AND w.irradiation IS NOT NULL AND NOT isnan(w.irradiation)
