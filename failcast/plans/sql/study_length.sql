SELECT r.vehicle_id, r.split, r.observed_length, t.length_of_study_time_step AS declared_length
FROM (SELECT vehicle_id, MIN(split) AS split, MAX(time_step) AS observed_length FROM readouts GROUP BY 1) r
LEFT JOIN tte t USING (vehicle_id)
