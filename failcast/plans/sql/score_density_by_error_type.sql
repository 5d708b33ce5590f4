WITH e AS (
  SELECT CASE WHEN s.y_proba >= 0.51 AND l.y = 0 THEN 'FP' WHEN s.y_proba < 0.51 AND l.y = 1 THEN 'FN' ELSE 'Correct' END AS error_type, s.y_proba AS x
  FROM scored_vehicles s JOIN (SELECT vehicle_id, CASE WHEN class_label = 4 THEN 1 ELSE 0 END AS y FROM eval_labels) l USING (vehicle_id)
  WHERE s.model_name = 'tuned' AND s.split = 'test'
), ends AS (SELECT min(x) AS lo, max(x) AS hi FROM e),
k AS (SELECT error_type, count(*) AS n, CASE WHEN max(x) > min(x) THEN stddev_samp(x) * power(count(*), -0.2) END AS h FROM e GROUP BY 1)
SELECT error_type, CAST(p AS INTEGER) AS point, lo + p * (hi - lo) / 199 AS score, avg(exp(-0.5 * ((lo + p * (hi - lo) / 199 - x) / h) ** 2) / (h * sqrt(2 * pi()))) AS density
FROM e JOIN k USING (error_type), ends, range(200) r(p) GROUP BY error_type, p, lo, hi
