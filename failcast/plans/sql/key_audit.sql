-- per table: rows, distinct vehicles, key uniqueness, vehicles absent from the readouts
WITH r AS (SELECT DISTINCT vehicle_id FROM readouts)
SELECT 'readouts' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(DISTINCT vehicle_id) AS BIGINT) AS vehicles,
       COUNT(DISTINCT vehicle_id) = COUNT(*) AS key_unique, CAST(0 AS BIGINT) AS without_readouts, TRUE AS required_present
FROM readouts
UNION ALL
SELECT 'specs', COUNT(*), COUNT(DISTINCT vehicle_id), COUNT(DISTINCT vehicle_id) = COUNT(*),
       (SELECT COUNT(*) FROM (SELECT DISTINCT vehicle_id FROM specs) s WHERE vehicle_id NOT IN (SELECT vehicle_id FROM r)), TRUE FROM specs
UNION ALL
SELECT 'tte', COUNT(*), COUNT(DISTINCT vehicle_id), COUNT(DISTINCT vehicle_id) = COUNT(*),
       (SELECT COUNT(*) FROM (SELECT DISTINCT vehicle_id FROM tte) s WHERE vehicle_id NOT IN (SELECT vehicle_id FROM r)), TRUE FROM tte
UNION ALL
SELECT 'eval_labels', COUNT(*), COUNT(DISTINCT vehicle_id), COUNT(DISTINCT vehicle_id) = COUNT(*),
       (SELECT COUNT(*) FROM (SELECT DISTINCT vehicle_id FROM eval_labels) s WHERE vehicle_id NOT IN (SELECT vehicle_id FROM r)), TRUE
FROM eval_labels
