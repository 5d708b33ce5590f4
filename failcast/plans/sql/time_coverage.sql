SELECT vehicle_id, MIN(split) AS split, MIN(time_step) AS min_time, MAX(time_step) AS max_time,
       CAST(COUNT(DISTINCT time_step) AS BIGINT) AS distinct_times, MAX(time_step) - MIN(time_step) + 1 AS time_range
FROM readouts GROUP BY vehicle_id
