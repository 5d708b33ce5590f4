WITH targets AS (
  SELECT vehicle_id, CAST(in_study_repair AS INTEGER) AS y FROM tte
  UNION ALL
  SELECT vehicle_id, CASE WHEN class_label = 4 THEN 1 ELSE 0 END FROM eval_labels
), lab AS (
  SELECT s.model_name, s.split, s.vehicle_id, t.y AS y_true, s.y_proba
  FROM scored_vehicles s JOIN targets t USING (vehicle_id)
), e AS (
  SELECT y_proba, CASE WHEN y_true = 0 AND y_proba >= 0.51 THEN 'FP' WHEN y_true = 1 AND y_proba < 0.51 THEN 'FN'
                       ELSE 'Correct' END AS error_type
  FROM lab WHERE model_name = 'tuned' AND split = 'test'
), rng AS (
  SELECT CASE WHEN MIN(y_proba) = MAX(y_proba) THEN MIN(y_proba) - 0.5 ELSE MIN(y_proba) END AS lo,
         CASE WHEN MIN(y_proba) = MAX(y_proba) THEN MAX(y_proba) + 0.5 ELSE MAX(y_proba) END AS hi FROM e
), b AS (
  SELECT error_type, LEAST(CAST(FLOOR((y_proba - lo) / ((hi - lo) / 40)) AS INTEGER), 39) AS bin FROM e, rng
), present AS (SELECT DISTINCT error_type FROM e),
grid AS (SELECT error_type, CAST(i AS INTEGER) AS bin FROM present, range(0, 40) r(i))
SELECT error_type, grid.bin, lo + grid.bin * ((hi - lo) / 40) AS lower, lo + (grid.bin + 1) * ((hi - lo) / 40) AS upper,
       CAST((SELECT COUNT(*) FROM b WHERE b.bin = grid.bin AND b.error_type = grid.error_type) AS BIGINT) AS vehicles
FROM grid, rng
