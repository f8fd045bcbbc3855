WITH {feeds},
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY plant_id, source_key, ts
            ORDER BY received_at DESC, ac_power DESC NULLS LAST, dc_power DESC NULLS LAST,
                     daily_yield DESC NULLS LAST, total_yield DESC NULLS LAST) AS rn
        FROM gen_parsed) WHERE rn = 1
),
r AS (
    SELECT l.plant_id, l.source_key, CAST(l.ts AS DATE) AS date,
           (l.ac_power IS NOT NULL AND NOT isnan(l.ac_power) AND l.ac_power > 0) AS producing,
           l.ac_power, l.dc_power, i.ac_capacity_kw
    FROM latest l JOIN inverters i ON l.source_key = i.source_key AND i.plant_id = l.plant_id
),
f AS (
    SELECT *, (producing AND ac_power >= ac_capacity_kw AND dc_power IS NOT NULL AND NOT isnan(dc_power)
               AND dc_power > ac_capacity_kw) AS clipped
    FROM r
)
SELECT plant_id, source_key, date, count(*) FILTER (WHERE producing) AS producing_rows,
       count(*) FILTER (WHERE clipped) AS clipped_rows,
       coalesce(sum((dc_power - ac_capacity_kw) * 0.25) FILTER (WHERE clipped), 0.0) AS clipped_dc_kwh
FROM f GROUP BY 1, 2, 3
