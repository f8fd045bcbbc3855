WITH {feeds},
d AS (
    SELECT 'generation' AS feed, plant_id,
           CAST(floor(epoch_us(received_at - (ts + INTERVAL 15 MINUTE)) / 1000000.0) AS BIGINT) AS delay
    FROM gen_parsed
    UNION ALL
    SELECT 'weather', plant_id,
           CAST(floor(epoch_us(received_at - (ts + INTERVAL 15 MINUTE)) / 1000000.0) AS BIGINT)
    FROM wea_parsed
)
SELECT feed, plant_id, count(*) AS rows, count(*) FILTER (WHERE delay > 3600) AS late_rows,
       max(delay) AS max_delay_s
FROM d GROUP BY 1, 2
