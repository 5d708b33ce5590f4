WITH targets AS (
  SELECT vehicle_id, CAST(in_study_repair AS INTEGER) AS y FROM tte
  UNION ALL
  SELECT vehicle_id, CASE WHEN class_label = 4 THEN 1 ELSE 0 END FROM eval_labels
), lab AS (
  SELECT s.model_name, s.split, s.vehicle_id, t.y AS y_true, s.y_proba
  FROM scored_vehicles s JOIN targets t USING (vehicle_id)
), tot AS (
  SELECT model_name, split, SUM(y_true) AS P, COUNT(*) AS n FROM lab GROUP BY 1, 2 HAVING P > 0
), t AS (SELECT DISTINCT model_name, split, y_proba AS threshold FROM lab)
SELECT t.model_name, t.split, t.threshold,
       SUM(CASE WHEN l.y_proba >= t.threshold AND l.y_true = 1 THEN 1 ELSE 0 END) * 1.0
         / SUM(CASE WHEN l.y_proba >= t.threshold THEN 1 ELSE 0 END) AS precision,
       SUM(CASE WHEN l.y_proba >= t.threshold AND l.y_true = 1 THEN 1 ELSE 0 END) * 1.0 / MAX(tot.P) AS recall,
       MAX(tot.P) * 1.0 / MAX(tot.n) AS baseline
FROM t JOIN tot USING (model_name, split) JOIN lab l USING (model_name, split)
GROUP BY 1, 2, 3
