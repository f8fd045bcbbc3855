WITH {feeds},
n AS (SELECT count(*) AS n FROM daylight),
per_ts AS (SELECT ts, count(*) AS c FROM daylight GROUP BY ts),
cum AS (SELECT ts, sum(c) OVER (ORDER BY ts) AS cum FROM per_ts),
shares AS (
    SELECT * FROM (VALUES (0.8), (0.5), (0.6), (0.4), (0.3), (0.7)) t(share)
),
found AS (
    SELECT s.share, min(cum.ts) AS cutoff, min(cum.cum) AS train_rows
    FROM shares s, n, cum
    WHERE cum.cum >= ceil(CAST(s.share AS DECIMAL(18, 6)) * n.n)
    GROUP BY s.share
)
SELECT CAST(share AS DOUBLE) AS train_share, cutoff, CAST(train_rows AS BIGINT) AS train_rows,
       CAST(n.n - train_rows AS BIGINT) AS test_rows, (train_rows > 0 AND n.n - train_rows > 0) AS usable
FROM found, n
