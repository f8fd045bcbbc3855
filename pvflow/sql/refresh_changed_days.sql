WITH {feeds},
last_day AS (SELECT date_trunc('day', max(ts)) AS start FROM gen_parsed),
g AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY side, plant_id, source_key, ts
            ORDER BY received_at DESC, ac_power DESC NULLS LAST, dc_power DESC NULLS LAST,
                     daily_yield DESC NULLS LAST, total_yield DESC NULLS LAST) AS rn
        FROM (SELECT *, 'after' AS side FROM gen_parsed
              UNION ALL SELECT *, 'before' FROM gen_parsed WHERE received_at < (SELECT start FROM last_day))) WHERE rn = 1
),
w AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY side, plant_id, ts
            ORDER BY received_at DESC, irradiation DESC NULLS LAST, ambient_temperature DESC NULLS LAST,
                     module_temperature DESC NULLS LAST) AS rn
        FROM (SELECT *, 'after' AS side FROM wea_parsed
              UNION ALL SELECT *, 'before' FROM wea_parsed WHERE received_at < (SELECT start FROM last_day))) WHERE rn = 1
),
cleaned AS (
    SELECT g.side, g.ts, g.plant_id, g.source_key,
           row(g.ac_power, g.dc_power, w.ambient_temperature, w.module_temperature, w.irradiation) AS measures
    FROM g JOIN w ON g.ts = w.ts AND g.plant_id = w.plant_id AND g.side = w.side
    WHERE g.ac_power IS NOT NULL AND NOT isnan(g.ac_power) AND w.irradiation IS NOT NULL AND NOT isnan(w.irradiation)
),
compared AS (
    SELECT coalesce(a.ts, b.ts)::DATE AS date, a.ts IS NOT NULL AS is_after, b.ts IS NOT NULL AS is_before,
           a.measures IS DISTINCT FROM b.measures AS differs
    FROM (SELECT * FROM cleaned WHERE side = 'after') a
    FULL JOIN (SELECT * FROM cleaned WHERE side = 'before') b
    ON a.ts = b.ts AND a.plant_id = b.plant_id AND a.source_key = b.source_key
),
touched AS (
    SELECT ts::DATE AS date FROM gen_parsed WHERE received_at >= (SELECT start FROM last_day)
    UNION SELECT ts::DATE FROM wea_parsed WHERE received_at >= (SELECT start FROM last_day)
)
SELECT date, count(*) FILTER (is_before) AS rows_before, count(*) FILTER (is_after) AS rows_after,
       count(*) FILTER (is_after AND NOT is_before) AS added, count(*) FILTER (is_before AND NOT is_after) AS removed,
       count(*) FILTER (is_after AND is_before AND differs) AS changed
FROM touched LEFT JOIN compared USING (date) GROUP BY date
