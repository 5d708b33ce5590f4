-- per split: summary of readouts per vehicle
WITH per AS (SELECT vehicle_id, MIN(split) AS split, COUNT(*) AS n FROM readouts WHERE time_step IS NOT NULL GROUP BY 1)
SELECT split, CAST(COUNT(*) AS BIGINT) AS vehicles, AVG(n) AS mean, STDDEV_SAMP(n) AS std, CAST(MIN(n) AS BIGINT) AS min,
       QUANTILE_CONT(n, 0.25) AS p25, QUANTILE_CONT(n, 0.5) AS p50, QUANTILE_CONT(n, 0.75) AS p75, CAST(MAX(n) AS BIGINT) AS max
FROM per GROUP BY 1
