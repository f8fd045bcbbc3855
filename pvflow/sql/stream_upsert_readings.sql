WITH {feeds},
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY plant_id, source_key, ts) AS versions,
           row_number() OVER (
               PARTITION BY plant_id, source_key, ts
               ORDER BY received_at DESC, ac_power DESC NULLS LAST, dc_power DESC NULLS LAST,
                        daily_yield DESC NULLS LAST, total_yield DESC NULLS LAST) AS rn
    FROM gen_parsed
)
SELECT plant_id, source_key, ts, date_time, dc_power, ac_power, daily_yield, total_yield, received_at,
       versions
FROM ranked WHERE rn = 1
