WITH {feeds},
w AS (
    SELECT plant_id, date_trunc('hour', ts) AS window_start, source_key, ac_power,
           (ac_power IS NOT NULL AND NOT isnan(ac_power)) AS has_ac
    FROM gen_parsed
)
SELECT plant_id, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS readings,
       count(*) FILTER (WHERE has_ac) AS ac_rows, sum(ac_power) FILTER (WHERE has_ac) AS ac_sum,
       count(DISTINCT source_key) AS inverters
FROM w GROUP BY plant_id, window_start
