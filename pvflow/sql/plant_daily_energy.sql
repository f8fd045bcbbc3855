WITH {feeds},
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY plant_id, source_key, ts
            ORDER BY received_at DESC, ac_power DESC NULLS LAST, dc_power DESC NULLS LAST,
                     daily_yield DESC NULLS LAST, total_yield DESC NULLS LAST) AS rn
        FROM gen_parsed) WHERE rn = 1
),
daily AS (
    SELECT plant_id, CAST(ts AS DATE) AS date, count(*) AS readings, sum(ac_power) * 0.25 AS energy_kwh
    FROM latest WHERE ac_power IS NOT NULL AND NOT isnan(ac_power) GROUP BY 1, 2
)
SELECT d.plant_id, d.date, d.readings, d.energy_kwh,
       CASE WHEN p.capacity_kw * 24.0 = 0 THEN NULL ELSE d.energy_kwh / (p.capacity_kw * 24.0) END AS capacity_factor
FROM daily d LEFT JOIN plants p ON d.plant_id = p.plant_id
