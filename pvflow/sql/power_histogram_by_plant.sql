WITH {feeds},
r AS (
    SELECT plant_id,
           CASE WHEN min(ac_power) = max(ac_power) THEN min(ac_power) - 0.5 ELSE min(ac_power) END AS lo,
           CASE WHEN min(ac_power) = max(ac_power) THEN max(ac_power) + 0.5 ELSE max(ac_power) END AS hi
    FROM clean GROUP BY plant_id
),
b AS (
    SELECT c.plant_id, CAST(least(floor((c.ac_power - r.lo) * 50.0 / (r.hi - r.lo)), 49) AS INTEGER) AS bin,
           count(*) AS n
    FROM clean c JOIN r ON c.plant_id = r.plant_id GROUP BY 1, 2
),
bins AS (SELECT CAST(i AS INTEGER) AS bin FROM range(50) t(i))
SELECT r.plant_id, bins.bin, r.lo + bins.bin * (r.hi - r.lo) / 50.0 AS bin_lo,
       r.lo + (bins.bin + 1) * (r.hi - r.lo) / 50.0 AS bin_hi, coalesce(b.n, 0) AS rows
FROM r CROSS JOIN bins LEFT JOIN b ON b.plant_id = r.plant_id AND b.bin = bins.bin
