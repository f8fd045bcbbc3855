WITH {feeds},
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY plant_id, source_key, ts
            ORDER BY received_at DESC, ac_power DESC NULLS LAST, dc_power DESC NULLS LAST,
                     daily_yield DESC NULLS LAST, total_yield DESC NULLS LAST) AS rn
        FROM gen_parsed) WHERE rn = 1
),
y AS (
    SELECT plant_id, source_key, CAST(ts AS DATE) AS date, daily_yield,
           lag(daily_yield) OVER (PARTITION BY plant_id, source_key, CAST(ts AS DATE) ORDER BY ts) AS prev
    FROM latest WHERE daily_yield IS NOT NULL AND NOT isnan(daily_yield)
)
SELECT plant_id, source_key, date, count(*) AS readings,
       count(*) FILTER (WHERE prev IS NOT NULL AND daily_yield < prev) AS decreases
FROM y GROUP BY 1, 2, 3
