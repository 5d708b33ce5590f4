SELECT CAST(SUM(CASE WHEN in_study_repair = 0 THEN 1 ELSE 0 END) AS BIGINT) AS negatives,
       CAST(SUM(CASE WHEN in_study_repair = 1 THEN 1 ELSE 0 END) AS BIGINT) AS positives,
       CASE WHEN SUM(CASE WHEN in_study_repair = 1 THEN 1 ELSE 0 END) > 0
            THEN SUM(CASE WHEN in_study_repair = 0 THEN 1 ELSE 0 END) * 1.0 / SUM(CASE WHEN in_study_repair = 1 THEN 1 ELSE 0 END)
       END AS weight
FROM tte
