WITH g AS (
  SELECT '*' AS specification, '*' AS level, vehicle_id FROM tte
  UNION ALL SELECT specification, level, vehicle_id FROM (UNPIVOT specs ON COLUMNS('Spec_.*') INTO NAME specification VALUE level)
), a AS (
  SELECT specification, level, length_of_study_time_step AS time_step, count(*) AS n, sum(in_study_repair) AS repairs FROM g JOIN tte USING (vehicle_id) GROUP BY ALL
), r AS (SELECT *, sum(n) OVER (PARTITION BY specification, level ORDER BY time_step DESC) AS at_risk FROM a)
SELECT specification, level, time_step, CAST(at_risk AS BIGINT) AS at_risk, CAST(repairs AS BIGINT) AS repairs,
  product(1 - repairs / at_risk) OVER (PARTITION BY specification, level ORDER BY time_step) AS repair_free
FROM r
