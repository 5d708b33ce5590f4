WITH targets AS (
  SELECT vehicle_id, CAST(in_study_repair AS INTEGER) AS y FROM tte
  UNION ALL
  SELECT vehicle_id, CASE WHEN class_label = 4 THEN 1 ELSE 0 END FROM eval_labels
), lab AS (
  SELECT s.model_name, s.split, s.vehicle_id, t.y AS y_true, s.y_proba
  FROM scored_vehicles s JOIN targets t USING (vehicle_id)
), banded AS (
  SELECT model_name, split, 'all' AS band, y_true, y_proba FROM lab
  UNION ALL SELECT model_name, split, 'mid', y_true, y_proba FROM lab WHERE y_proba > 0.2 AND y_proba < 0.8
), e AS (SELECT model_name, split, band, QUANTILE_CONT(y_proba, 0.1) AS e1, QUANTILE_CONT(y_proba, 0.2) AS e2, QUANTILE_CONT(y_proba, 0.3) AS e3, QUANTILE_CONT(y_proba, 0.4) AS e4, QUANTILE_CONT(y_proba, 0.5) AS e5, QUANTILE_CONT(y_proba, 0.6) AS e6, QUANTILE_CONT(y_proba, 0.7) AS e7, QUANTILE_CONT(y_proba, 0.8) AS e8, QUANTILE_CONT(y_proba, 0.9) AS e9 FROM banded GROUP BY 1, 2, 3)
SELECT model_name, split, band, CAST(CASE WHEN e1 < y_proba THEN 1 ELSE 0 END + CASE WHEN e2 < y_proba THEN 1 ELSE 0 END + CASE WHEN e3 < y_proba THEN 1 ELSE 0 END + CASE WHEN e4 < y_proba THEN 1 ELSE 0 END + CASE WHEN e5 < y_proba THEN 1 ELSE 0 END + CASE WHEN e6 < y_proba THEN 1 ELSE 0 END + CASE WHEN e7 < y_proba THEN 1 ELSE 0 END + CASE WHEN e8 < y_proba THEN 1 ELSE 0 END + CASE WHEN e9 < y_proba THEN 1 ELSE 0 END AS INTEGER) AS bin, CAST(COUNT(*) AS BIGINT) AS rows,
       AVG(y_proba) AS mean_score, AVG(CAST(y_true AS DOUBLE)) AS positive_rate
FROM banded JOIN e USING (model_name, split, band) GROUP BY 1, 2, 3, 4
