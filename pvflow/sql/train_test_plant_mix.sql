WITH {feeds},
n AS (SELECT count(*) AS n FROM daylight),
per_ts AS (SELECT ts, count(*) AS c FROM daylight GROUP BY ts),
cum AS (SELECT ts, sum(c) OVER (ORDER BY ts) AS cum FROM per_ts),
cut AS (SELECT min(ts) AS cutoff FROM cum, n WHERE cum >= ceil(CAST(0.8 AS DECIMAL(18, 6)) * n.n)),
s AS (SELECT d.plant_id, d.ts, d.ts <= cut.cutoff AS is_train FROM daylight d, cut)
SELECT plant_id, count(*) FILTER (WHERE is_train) AS train_rows, count(*) FILTER (WHERE NOT is_train) AS test_rows,
       min(ts) FILTER (WHERE is_train) AS first_train, max(ts) FILTER (WHERE is_train) AS last_train,
       min(ts) FILTER (WHERE NOT is_train) AS first_test, max(ts) FILTER (WHERE NOT is_train) AS last_test
FROM s GROUP BY plant_id
