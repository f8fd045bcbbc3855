WITH gen_t AS (
    SELECT g.*,
           CASE p.gen_time_format
               WHEN 'dd-MM-yyyy HH:mm' THEN try_strptime(g.date_time, '%d-%m-%Y %H:%M')
               WHEN 'yyyy-MM-dd HH:mm:ss' THEN try_strptime(g.date_time, '%Y-%m-%d %H:%M:%S')
           END AS ts
    FROM generation g LEFT JOIN plants p ON g.plant_id = p.plant_id
),
wea_t AS (
    SELECT w.*,
           CASE p.weather_time_format
               WHEN 'dd-MM-yyyy HH:mm' THEN try_strptime(w.date_time, '%d-%m-%Y %H:%M')
               WHEN 'yyyy-MM-dd HH:mm:ss' THEN try_strptime(w.date_time, '%Y-%m-%d %H:%M:%S')
           END AS ts
    FROM weather w LEFT JOIN plants p ON w.plant_id = p.plant_id
),
g AS (
    SELECT 'generation' AS feed, plant_id, count(*) AS rows,
           count(*) FILTER (WHERE ts IS NULL) AS bad_time,
           count(*) FILTER (WHERE ac_power IS NULL) AS null_target,
           count(*) FILTER (WHERE isnan(ac_power)) AS nan_target,
           min(ts) AS first_ts, max(ts) AS last_ts
    FROM gen_t GROUP BY plant_id
),
gd AS (
    SELECT plant_id, count(*) AS d FROM (
        SELECT DISTINCT date_time, plant_id, source_key, dc_power, ac_power, daily_yield, total_yield, received_at
        FROM generation) GROUP BY plant_id
),
gk AS (
    SELECT plant_id, count(*) AS k FROM (
        SELECT ts, plant_id, source_key FROM gen_t GROUP BY 1, 2, 3 HAVING count(*) >= 2) GROUP BY plant_id
),
w AS (
    SELECT 'weather' AS feed, plant_id, count(*) AS rows,
           count(*) FILTER (WHERE ts IS NULL) AS bad_time,
           count(*) FILTER (WHERE irradiation IS NULL) AS null_target,
           count(*) FILTER (WHERE isnan(irradiation)) AS nan_target,
           min(ts) AS first_ts, max(ts) AS last_ts
    FROM wea_t GROUP BY plant_id
),
wd AS (
    SELECT plant_id, count(*) AS d FROM (
        SELECT DISTINCT date_time, plant_id, source_key, ambient_temperature, module_temperature, irradiation,
               received_at
        FROM weather) GROUP BY plant_id
),
wk AS (
    SELECT plant_id, count(*) AS k FROM (
        SELECT ts, plant_id FROM wea_t GROUP BY 1, 2 HAVING count(*) >= 2) GROUP BY plant_id
)
SELECT g.feed, g.plant_id, g.rows, g.bad_time, g.null_target, g.nan_target, g.rows - gd.d AS exact_repeats,
       coalesce(gk.k, 0) AS repeated_keys, g.first_ts, g.last_ts
FROM g JOIN gd ON g.plant_id IS NOT DISTINCT FROM gd.plant_id
LEFT JOIN gk ON g.plant_id IS NOT DISTINCT FROM gk.plant_id
UNION ALL
SELECT w.feed, w.plant_id, w.rows, w.bad_time, w.null_target, w.nan_target, w.rows - wd.d,
       coalesce(wk.k, 0), w.first_ts, w.last_ts
FROM w JOIN wd ON w.plant_id IS NOT DISTINCT FROM wd.plant_id
LEFT JOIN wk ON w.plant_id IS NOT DISTINCT FROM wk.plant_id
