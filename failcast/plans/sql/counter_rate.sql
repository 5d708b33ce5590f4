WITH v AS (
  SELECT vehicle_id, time_step, c.counter, c.v FROM readouts,
  LATERAL (SELECT UNNEST(['s171_0','s666_0','s427_0','s837_0','s309_0','s835_0','s370_0','s100_0']) AS counter,
                  UNNEST([s171_0, s666_0, s427_0, s837_0, s309_0, s835_0, s370_0, s100_0]) AS v) c
), p AS (
  SELECT vehicle_id, counter, CASE WHEN isnan(v) OR isinf(v) THEN NULL ELSE v END AS v, time_step FROM v
), a AS (
  SELECT vehicle_id, counter,
         ARG_MIN(v, (time_step, v)) FILTER (WHERE v IS NOT NULL) AS first,
         ARG_MAX(v, (time_step, v)) FILTER (WHERE v IS NOT NULL) AS last,
         MIN(time_step) FILTER (WHERE v IS NOT NULL) AS t0, MAX(time_step) FILTER (WHERE v IS NOT NULL) AS t1
  FROM p GROUP BY 1, 2
)
SELECT vehicle_id, counter, CASE WHEN t1 > t0 THEN (last - first) / (t1 - t0) END AS rate FROM a
