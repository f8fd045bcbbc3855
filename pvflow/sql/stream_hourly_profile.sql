WITH {feeds}
SELECT hour, count(*) AS rows, avg(ac_power) AS mean_ac_power
FROM clean GROUP BY hour
