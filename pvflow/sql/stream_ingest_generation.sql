WITH {feeds},
d AS (
    SELECT DISTINCT text_time, plant_id, source_key, dc_power, ac_power, daily_yield, total_yield, received_at, ts
    FROM gen_typed
)
SELECT strftime(ts, '%Y-%m-%d %H:%M:%S') AS date_time, plant_id, source_key, dc_power, ac_power, daily_yield,
       total_yield, received_at, ts, CAST(hour(ts) AS INTEGER) AS hour, CAST(day(ts) AS INTEGER) AS day,
       CAST(month(ts) AS INTEGER) AS month
FROM d
