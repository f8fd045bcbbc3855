WITH {feeds},
wk AS (
    SELECT ts, plant_id, count(*) AS rows,
           count(DISTINCT (ambient_temperature, module_temperature, irradiation)) AS versions
    FROM wea_parsed GROUP BY 1, 2 HAVING count(*) >= 2
),
gk AS (SELECT ts, plant_id, count(*) AS readings FROM gen_parsed GROUP BY 1, 2)
SELECT strftime(wk.ts, '%Y-%m-%d %H:%M:%S') AS date_time, wk.plant_id, wk.rows, wk.versions,
       coalesce(gk.readings, 0) AS readings
FROM wk LEFT JOIN gk ON wk.ts = gk.ts AND wk.plant_id = gk.plant_id
