WITH targets AS (
  SELECT vehicle_id, CAST(in_study_repair AS INTEGER) AS y FROM tte
  UNION ALL
  SELECT vehicle_id, CASE WHEN class_label = 4 THEN 1 ELSE 0 END FROM eval_labels
), lab AS (
  SELECT s.model_name, s.split, s.vehicle_id, t.y AS y_true, s.y_proba
  FROM scored_vehicles s JOIN targets t USING (vehicle_id)
)
SELECT model_name, split, vehicle_id, y_true, y_proba,
       CASE WHEN y_proba >= 0.51 THEN 1 ELSE 0 END AS y_pred,
       CASE WHEN y_true = 0 AND y_proba >= 0.51 THEN 'FP' WHEN y_true = 1 AND y_proba < 0.51 THEN 'FN' ELSE 'Correct' END
         AS error_type
FROM lab
