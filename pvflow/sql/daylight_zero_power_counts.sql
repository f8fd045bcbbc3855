WITH {feeds}
SELECT plant_id, CAST(substr(date_time, 1, 10) AS DATE) AS date, count(*) AS daylight_rows,
       count(*) FILTER (WHERE ac_power = 0) AS zero_rows,
       count(DISTINCT source_key) FILTER (WHERE ac_power = 0) AS inverters_with_zero
FROM clean WHERE irradiation > 0 GROUP BY 1, 2
