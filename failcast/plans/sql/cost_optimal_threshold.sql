WITH targets AS (
  SELECT vehicle_id, CAST(in_study_repair AS INTEGER) AS y FROM tte
  UNION ALL
  SELECT vehicle_id, CASE WHEN class_label = 4 THEN 1 ELSE 0 END FROM eval_labels
), lab AS (
  SELECT s.model_name, s.split, s.vehicle_id, t.y AS y_true, s.y_proba
  FROM scored_vehicles s JOIN targets t USING (vehicle_id)
), grid AS (
  SELECT i, CASE WHEN i = 98 THEN CAST(0.99 AS DOUBLE)
                 ELSE CAST(i AS DOUBLE) * ((CAST(0.99 AS DOUBLE) - CAST(0.01 AS DOUBLE)) / 98) + CAST(0.01 AS DOUBLE) END AS t
  FROM range(0, 99) r(i)
), g AS (SELECT DISTINCT model_name, split FROM lab), c AS (
  SELECT g.model_name, g.split, grid.i, grid.t,
         SUM(CASE WHEN l.y_proba < grid.t AND l.y_true = 0 THEN 1 ELSE 0 END) AS tn,
         SUM(CASE WHEN l.y_proba >= grid.t AND l.y_true = 0 THEN 1 ELSE 0 END) AS fp,
         SUM(CASE WHEN l.y_proba < grid.t AND l.y_true = 1 THEN 1 ELSE 0 END) AS fn,
         SUM(CASE WHEN l.y_proba >= grid.t AND l.y_true = 1 THEN 1 ELSE 0 END) AS tp
  FROM g CROSS JOIN grid JOIN lab l ON l.model_name = g.model_name AND l.split = g.split
  GROUP BY 1, 2, 3, 4
), r AS (
  SELECT *, CASE WHEN tp + fp > 0 THEN tp * 1.0 / (tp + fp) ELSE 0 END AS precision,
            CASE WHEN tp + fn > 0 THEN tp * 1.0 / (tp + fn) ELSE 0 END AS recall FROM c
)
, s AS (SELECT model_name, split, i, ROUND(t, 2) AS threshold, CAST(tn AS BIGINT) AS tn, CAST(fp AS BIGINT) AS fp,
       CAST(fn AS BIGINT) AS fn, CAST(tp AS BIGINT) AS tp, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1,
       CAST(50 * fn + fp AS DOUBLE) AS cost
FROM r
  WHERE split = 'validation'
)
SELECT model_name, CAST(rank AS INTEGER) AS rank, threshold, cost, fp, fn FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY model_name ORDER BY cost, i) AS rank FROM s
) WHERE rank <= 10
