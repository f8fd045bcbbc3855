WITH {feeds},
n AS (SELECT count(*) AS n FROM daylight),
per_ts AS (SELECT ts, count(*) AS c FROM daylight GROUP BY ts),
cum AS (SELECT ts, sum(c) OVER (ORDER BY ts) AS cum FROM per_ts),
cut AS (SELECT min(ts) AS cutoff FROM cum, n WHERE cum >= ceil(CAST(0.8 AS DECIMAL(18, 6)) * n.n))
SELECT date_time, plant_id, source_key, ts, ac_power,
       CASE WHEN ts <= cut.cutoff THEN 'train' ELSE 'test' END AS side
FROM daylight, cut
