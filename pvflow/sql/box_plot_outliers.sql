WITH {feeds},
q AS (
    SELECT plant_id, quantile_cont(ac_power, 0.25) AS q1, quantile_cont(ac_power, 0.75) AS q3
    FROM clean GROUP BY plant_id
),
f AS (SELECT plant_id, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT c.plant_id, c.date_time, c.source_key, c.ac_power,
       CASE WHEN c.ac_power < f.lo THEN 'low' ELSE 'high' END AS side
FROM clean c JOIN f ON c.plant_id = f.plant_id
WHERE c.ac_power < f.lo OR c.ac_power > f.hi
