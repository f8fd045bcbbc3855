WITH {feeds},
s AS (
    SELECT plant_id, 'irradiation' AS feature, irradiation AS x, ac_power FROM clean
    UNION ALL SELECT plant_id, 'dc_power', dc_power, ac_power FROM clean
    UNION ALL SELECT plant_id, 'module_temperature', module_temperature, ac_power FROM clean
),
a AS (
    SELECT plant_id, feature, count(*) AS rows, covar_pop(x, ac_power) AS cv,
           stddev_pop(x) AS sx, stddev_pop(ac_power) AS sy
    FROM s WHERE x IS NOT NULL AND NOT isnan(x) GROUP BY 1, 2
)
SELECT plant_id, feature, rows,
       CASE WHEN sx = 0 OR sy = 0 THEN NULL ELSE cv / (sx * sy) END AS correlation
FROM a
