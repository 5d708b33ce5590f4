WITH targets AS (
  SELECT vehicle_id, CAST(in_study_repair AS INTEGER) AS y FROM tte
  UNION ALL
  SELECT vehicle_id, CASE WHEN class_label = 4 THEN 1 ELSE 0 END FROM eval_labels
), lab AS (
  SELECT s.model_name, s.split, s.vehicle_id, t.y AS y_true, s.y_proba
  FROM scored_vehicles s JOIN targets t USING (vehicle_id)
), c AS (
  SELECT model_name, split,
         SUM(CASE WHEN y_proba < 0.51 AND y_true = 0 THEN 1 ELSE 0 END) AS tn,
         SUM(CASE WHEN y_proba >= 0.51 AND y_true = 0 THEN 1 ELSE 0 END) AS fp,
         SUM(CASE WHEN y_proba < 0.51 AND y_true = 1 THEN 1 ELSE 0 END) AS fn,
         SUM(CASE WHEN y_proba >= 0.51 AND y_true = 1 THEN 1 ELSE 0 END) AS tp
  FROM lab GROUP BY 1, 2
)
SELECT model_name, split, fp / (fp + tn + 1e-9) AS fpr, fn / (fn + tp + 1e-9) AS fnr FROM c
