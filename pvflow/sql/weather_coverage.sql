WITH {feeds},
gk AS (SELECT ts, plant_id, count(*) AS g FROM gen_parsed GROUP BY 1, 2),
wk AS (SELECT ts, plant_id, count(*) AS w FROM wea_parsed GROUP BY 1, 2),
k AS (
    SELECT coalesce(gk.plant_id, wk.plant_id) AS plant_id, coalesce(g, 0) AS g, coalesce(w, 0) AS w
    FROM gk FULL OUTER JOIN wk ON gk.ts = wk.ts AND gk.plant_id = wk.plant_id
)
SELECT plant_id,
       CAST(sum(g) AS BIGINT) AS readings,
       CAST(sum(CASE WHEN w = 0 THEN g ELSE 0 END) AS BIGINT) AS no_weather,
       CAST(sum(CASE WHEN w >= 2 THEN g ELSE 0 END) AS BIGINT) AS multi_weather,
       CAST(sum(w) AS BIGINT) AS weather_rows,
       CAST(sum(CASE WHEN g = 0 THEN w ELSE 0 END) AS BIGINT) AS unused_weather,
       CAST(sum(g * greatest(w, 1)) AS BIGINT) AS raw_rows
FROM k GROUP BY plant_id
