WITH targets AS (
  SELECT vehicle_id, CAST(in_study_repair AS INTEGER) AS y FROM tte
  UNION ALL
  SELECT vehicle_id, CASE WHEN class_label = 4 THEN 1 ELSE 0 END FROM eval_labels
), lab AS (
  SELECT s.model_name, s.split, s.vehicle_id, t.y AS y_true, s.y_proba
  FROM scored_vehicles s JOIN targets t USING (vehicle_id)
)
SELECT p.model_name, p.split, CAST(p.positives AS BIGINT) AS positives, CAST(p.negatives AS BIGINT) AS negatives,
       CASE WHEN p.positives > 0 AND p.negatives > 0 THEN w.wins / (p.positives * p.negatives) END AS roc_auc
FROM (SELECT model_name, split, SUM(y_true) AS positives, SUM(1 - y_true) AS negatives FROM lab GROUP BY 1, 2) p
LEFT JOIN (
  SELECT a.model_name, a.split,
         SUM(CASE WHEN a.y_proba > b.y_proba THEN 1.0 WHEN a.y_proba = b.y_proba THEN 0.5 ELSE 0 END) AS wins
  FROM lab a JOIN lab b ON a.model_name = b.model_name AND a.split = b.split AND a.y_true = 1 AND b.y_true = 0
  GROUP BY 1, 2
) w USING (model_name, split)
