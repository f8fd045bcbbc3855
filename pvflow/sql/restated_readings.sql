WITH {feeds},
d AS (
    SELECT ts, plant_id, source_key, received_at, count(*) AS n
    FROM gen_typed
    GROUP BY text_time, plant_id, source_key, dc_power, ac_power, daily_yield, total_yield, received_at, ts
)
SELECT strftime(ts, '%Y-%m-%d %H:%M:%S') AS date_time, plant_id, source_key, count(*) AS versions,
       CAST(sum(n) AS BIGINT) AS rows, min(received_at) AS first_received, max(received_at) AS last_received
FROM d GROUP BY ts, plant_id, source_key HAVING count(*) >= 2
