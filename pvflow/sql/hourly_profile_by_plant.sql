WITH {feeds}
SELECT plant_id, hour, count(*) AS rows, avg(ac_power) AS mean_ac_power, avg(irradiation) AS mean_irradiation
FROM clean GROUP BY plant_id, hour
