SELECT vehicle_id, 'train' AS split, CAST(in_study_repair AS INTEGER) AS target FROM tte
UNION ALL
SELECT vehicle_id, split, CASE WHEN class_label = 4 THEN 1 ELSE 0 END FROM eval_labels
