-- one-hot indicators of the specification columns with the train vocabulary (first level dropped)
WITH v AS (SELECT vehicle_id, MIN(split) AS split FROM readouts GROUP BY 1),
sv AS (SELECT vehicle_id, split, u.col, u.val FROM specs, LATERAL (SELECT UNNEST(['Spec_0', 'Spec_1', 'Spec_2', 'Spec_3', 'Spec_4', 'Spec_5', 'Spec_6', 'Spec_7']) AS col, UNNEST([Spec_0, Spec_1, Spec_2, Spec_3, Spec_4, Spec_5, Spec_6, Spec_7]) AS val) u),
lv AS (SELECT DISTINCT col, val AS lvl FROM sv WHERE split = 'train' AND val IS NOT NULL),
kept AS (SELECT col, lvl FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY col ORDER BY lvl) AS r FROM lv) WHERE r > 1),
has AS (SELECT DISTINCT vehicle_id FROM specs)
SELECT v.vehicle_id, v.split, kept.col || '_' || kept.lvl AS feature,
       CAST(CASE WHEN has.vehicle_id IS NULL THEN NULL WHEN sv.val = kept.lvl THEN 1 ELSE 0 END AS INTEGER) AS value
FROM v CROSS JOIN kept
LEFT JOIN has ON has.vehicle_id = v.vehicle_id
LEFT JOIN sv ON sv.vehicle_id = v.vehicle_id AND sv.col = kept.col
