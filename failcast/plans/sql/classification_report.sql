WITH targets AS (
  SELECT vehicle_id, CAST(in_study_repair AS INTEGER) AS y FROM tte
  UNION ALL
  SELECT vehicle_id, CASE WHEN class_label = 4 THEN 1 ELSE 0 END FROM eval_labels
), lab AS (
  SELECT s.model_name, s.split, s.vehicle_id, t.y AS y_true, s.y_proba
  FROM scored_vehicles s JOIN targets t USING (vehicle_id)
), c AS (
  SELECT model_name, split,
         SUM(CASE WHEN y_proba < 0.5 AND y_true = 0 THEN 1 ELSE 0 END) * 1.0 AS tn,
         SUM(CASE WHEN y_proba >= 0.5 AND y_true = 0 THEN 1 ELSE 0 END) * 1.0 AS fp,
         SUM(CASE WHEN y_proba < 0.5 AND y_true = 1 THEN 1 ELSE 0 END) * 1.0 AS fn,
         SUM(CASE WHEN y_proba >= 0.5 AND y_true = 1 THEN 1 ELSE 0 END) * 1.0 AS tp
  FROM lab GROUP BY 1, 2
), k AS (
  SELECT model_name, split, '0' AS label, tn AS t, fn AS f_pred, fp AS f_true, tn + fp AS support, tn + fp + fn + tp AS total FROM c
  UNION ALL SELECT model_name, split, '1', tp, fp, fn, tp + fn, tn + fp + fn + tp FROM c
), m AS (
  SELECT *, CASE WHEN t + f_pred > 0 THEN t / (t + f_pred) ELSE 0 END AS precision,
            CASE WHEN t + f_true > 0 THEN t / (t + f_true) ELSE 0 END AS recall FROM k
), f AS (
  SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1 FROM m
)
SELECT model_name, split, label, precision, recall, f1, CAST(support AS BIGINT) AS support FROM f
UNION ALL
SELECT model_name, split, 'accuracy', NULL, NULL, CASE WHEN MAX(total) > 0 THEN SUM(t) / MAX(total) ELSE 0 END,
       CAST(MAX(total) AS BIGINT) FROM f GROUP BY 1, 2
UNION ALL
SELECT model_name, split, 'macro avg', AVG(precision), AVG(recall), AVG(f1), CAST(MAX(total) AS BIGINT) FROM f GROUP BY 1, 2
UNION ALL
SELECT model_name, split, 'weighted avg',
       CASE WHEN MAX(total) > 0 THEN SUM(precision * support) / MAX(total) ELSE 0 END,
       CASE WHEN MAX(total) > 0 THEN SUM(recall * support) / MAX(total) ELSE 0 END,
       CASE WHEN MAX(total) > 0 THEN SUM(f1 * support) / MAX(total) ELSE 0 END, CAST(MAX(total) AS BIGINT)
FROM f GROUP BY 1, 2
