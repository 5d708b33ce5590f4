WITH targets AS (
  SELECT vehicle_id, CAST(in_study_repair AS INTEGER) AS y FROM tte
  UNION ALL
  SELECT vehicle_id, CASE WHEN class_label = 4 THEN 1 ELSE 0 END FROM eval_labels
), lab AS (
  SELECT s.model_name, s.split, s.vehicle_id, t.y AS y_true, s.y_proba
  FROM scored_vehicles s JOIN targets t USING (vehicle_id)
), st AS (
  SELECT model_name, split, y_proba, SUM(y_true) AS pos, SUM(1 - y_true) AS neg FROM lab GROUP BY 1, 2, 3
), cum AS (
  SELECT *, SUM(pos) OVER w AS cp, SUM(neg) OVER w AS cn, SUM(pos) OVER (PARTITION BY model_name, split) AS tp
  FROM st WINDOW w AS (PARTITION BY model_name, split ORDER BY y_proba DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT model_name, split, CASE WHEN MAX(tp) > 0 THEN SUM(pos / tp * cp / (cp + cn)) END AS average_precision
FROM cum GROUP BY 1, 2
