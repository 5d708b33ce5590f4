-- per vehicle and counter: first/last in time, change, mean, population std, trend
WITH p AS (
  SELECT vehicle_id, time_step, u.counter, CASE WHEN isnan(u.v) OR isinf(u.v) THEN NULL ELSE u.v END AS v
  FROM readouts, LATERAL (SELECT UNNEST(['s171_0', 's666_0', 's427_0', 's837_0', 's309_0', 's835_0', 's370_0', 's100_0']) AS counter, UNNEST([s171_0, s666_0, s427_0, s837_0, s309_0, s835_0, s370_0, s100_0]) AS v) u
), a AS (
  SELECT vehicle_id, counter,
         ARG_MIN(v, (time_step, v)) FILTER (WHERE v IS NOT NULL) AS first,
         ARG_MAX(v, (time_step, v)) FILTER (WHERE v IS NOT NULL) AS last,
         AVG(v) AS mean, STDDEV_POP(v) AS std,
         MIN(time_step) FILTER (WHERE v IS NOT NULL) AS t0, MAX(time_step) FILTER (WHERE v IS NOT NULL) AS t1,
         MIN(v) AS vmin, MAX(v) AS vmax, REGR_SLOPE(v, time_step) AS s, REGR_R2(v, time_step) AS r
  FROM p GROUP BY 1, 2
)
SELECT vehicle_id, counter, first, last, last - first AS delta, mean, std,
       CASE WHEN t1 > t0 THEN s END AS slope, CASE WHEN t1 > t0 AND vmax > vmin THEN r END AS r2
FROM a
