WITH {feeds},
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY plant_id, source_key, ts
            ORDER BY received_at DESC, ac_power DESC NULLS LAST, dc_power DESC NULLS LAST,
                     daily_yield DESC NULLS LAST, total_yield DESC NULLS LAST) AS rn
        FROM gen_parsed) WHERE rn = 1
),
measured AS (
    SELECT plant_id, source_key, time_bucket(INTERVAL 15 MINUTE, ts) AS ts, avg(ac_power) AS value
    FROM latest WHERE ac_power IS NOT NULL AND NOT isnan(ac_power) GROUP BY 1, 2, 3
),
every AS (
    SELECT plant_id, source_key, unnest(generate_series(min(ts), max(ts), INTERVAL 15 MINUTE)) AS ts FROM measured GROUP BY 1, 2
),
around AS (
    SELECT e.*, m.value,
           last_value(CASE WHEN m.value IS NOT NULL THEN e.ts END IGNORE NULLS) OVER back AS t0, last_value(m.value IGNORE NULLS) OVER back AS v0,
           first_value(CASE WHEN m.value IS NOT NULL THEN e.ts END IGNORE NULLS) OVER ahead AS t1, first_value(m.value IGNORE NULLS) OVER ahead AS v1
    FROM every e LEFT JOIN measured m USING (plant_id, source_key, ts)
    WINDOW back AS (PARTITION BY e.plant_id, e.source_key ORDER BY e.ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           ahead AS (PARTITION BY e.plant_id, e.source_key ORDER BY e.ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
marked AS (
    SELECT *, CASE WHEN value IS NOT NULL THEN 'measured' WHEN epoch(t1 - t0) <= 9 * 900 THEN 'filled' ELSE 'missing' END AS status FROM around
)
SELECT plant_id, source_key, ts,
       CASE status WHEN 'measured' THEN value WHEN 'filled' THEN v0 + (v1 - v0) * epoch(ts - t0) / epoch(t1 - t0) END AS ac_power, status
FROM marked
