WITH {feeds},
spans AS (
    SELECT plant_id, CAST(ts AS DATE) AS date, min(epoch(ts) // 900) AS first, max(epoch(ts) // 900) AS last
    FROM wea_parsed WHERE irradiation > 0 AND NOT isnan(irradiation) GROUP BY 1, 2
),
counts AS (
    SELECT s.plant_id, g.source_key, s.date, count(DISTINCT epoch(g.ts) // 900) AS delivered,
           count(DISTINCT CASE WHEN g.ac_power > 0 AND NOT isnan(g.ac_power) THEN epoch(g.ts) // 900 END) AS producing
    FROM gen_parsed g JOIN spans s
      ON g.plant_id = s.plant_id AND CAST(g.ts AS DATE) = s.date AND epoch(g.ts) // 900 BETWEEN s.first AND s.last
    GROUP BY 1, 2, 3
)
SELECT i.plant_id, i.source_key, s.date, CAST(s.last - s.first + 1 AS BIGINT) AS expected,
       coalesce(c.delivered, 0) AS delivered, coalesce(c.producing, 0) AS producing,
       coalesce(c.delivered, 0) / (s.last - s.first + 1) AS availability
FROM inverters i JOIN spans s ON i.plant_id = s.plant_id
LEFT JOIN counts c ON c.plant_id = i.plant_id AND c.source_key = i.source_key AND c.date = s.date
