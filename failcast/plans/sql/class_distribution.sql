WITH u AS (
  SELECT 'tte' AS source, 'train' AS split, CAST(in_study_repair AS INTEGER) AS value, COUNT(*) AS count FROM tte GROUP BY 3
  UNION ALL
  SELECT 'eval_labels', split, CAST(class_label AS INTEGER), COUNT(*) FROM eval_labels GROUP BY 2, 3
)
SELECT source, split, value, CAST(count AS BIGINT) AS count, count * 1.0 / SUM(count) OVER (PARTITION BY source, split) AS share
FROM u
