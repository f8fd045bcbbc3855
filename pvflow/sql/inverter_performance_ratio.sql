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
),
daily AS (
    SELECT g.plant_id, g.source_key, CAST(g.ts AS DATE) AS date, sum(g.ac_power) / 4 AS energy_kwh,
           any_value(i.dc_capacity_kw) * sum(w.irradiation) / 4 AS expected_kwh
    FROM g JOIN w ON g.ts = w.ts AND g.plant_id = w.plant_id
    JOIN inverters i ON i.plant_id = g.plant_id AND i.source_key = g.source_key
    WHERE g.ac_power IS NOT NULL AND NOT isnan(g.ac_power) AND w.irradiation IS NOT NULL AND NOT isnan(w.irradiation)
    GROUP BY 1, 2, 3
),
ratios AS (SELECT *, energy_kwh / expected_kwh AS performance_ratio FROM daily WHERE expected_kwh > 0 AND NOT isnan(expected_kwh)),
compared AS (SELECT *, median(performance_ratio) OVER (PARTITION BY plant_id, date) AS plant_median FROM ratios)
SELECT *, performance_ratio / nullif(plant_median, 0) AS relative_ratio FROM compared
