WITH {feeds},
n AS (SELECT count(*) AS n FROM daylight),
per_ts AS (SELECT ts, count(*) AS c FROM daylight GROUP BY ts),
cum AS (SELECT ts, sum(c) OVER (ORDER BY ts) AS cum FROM per_ts),
cut AS (SELECT min(cum) AS train FROM cum, n WHERE cum >= ceil(CAST(0.8 AS DECIMAL(18, 6)) * n.n))
SELECT 'raw' AS stage, count(*) AS rows FROM raw_flagged
UNION ALL SELECT 'no_weather', count(*) FROM raw_flagged WHERE NOT weather_matched
UNION ALL SELECT 'no_target', count(*) FROM raw_flagged WHERE ac_power IS NULL OR isnan(ac_power)
UNION ALL SELECT 'clean', count(*) FROM clean
UNION ALL SELECT 'daylight', count(*) FROM daylight
UNION ALL SELECT 'train', CAST(train AS BIGINT) FROM cut
UNION ALL SELECT 'test', CAST(n.n - cut.train AS BIGINT) FROM cut, n
