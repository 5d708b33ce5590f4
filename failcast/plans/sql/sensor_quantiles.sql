-- per vehicle and counter: exact interpolated quantiles of present values
WITH p AS (
  SELECT vehicle_id, u.counter, CASE WHEN isnan(u.v) OR isinf(u.v) THEN NULL ELSE u.v END AS v
  FROM readouts, LATERAL (SELECT UNNEST(['s171_0', 's666_0', 's427_0', 's837_0', 's309_0', 's835_0', 's370_0', 's100_0']) AS counter, UNNEST([s171_0, s666_0, s427_0, s837_0, s309_0, s835_0, s370_0, s100_0]) AS v) u
)
SELECT vehicle_id, counter, QUANTILE_CONT(v, 0.1) AS p10, QUANTILE_CONT(v, 0.25) AS p25, QUANTILE_CONT(v, 0.5) AS p50,
       QUANTILE_CONT(v, 0.75) AS p75, QUANTILE_CONT(v, 0.9) AS p90
FROM p GROUP BY 1, 2
