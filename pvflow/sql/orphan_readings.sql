WITH pairs AS (SELECT plant_id, source_key, count(*) AS rows FROM generation GROUP BY 1, 2),
c AS (
    SELECT p.plant_id, p.source_key, p.rows,
           CASE WHEN p.plant_id NOT IN (SELECT plant_id FROM plants WHERE plant_id IS NOT NULL)
                     OR p.plant_id IS NULL THEN 'unknown_plant'
                WHEN i.source_key IS NULL THEN 'unknown_inverter'
                WHEN i.plant_id IS DISTINCT FROM p.plant_id THEN 'wrong_plant' END AS problem
    FROM pairs p LEFT JOIN inverters i ON p.source_key = i.source_key
)
SELECT plant_id, source_key, problem, rows FROM c WHERE problem IS NOT NULL
