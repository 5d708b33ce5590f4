-- fifty equal-width bins of readouts per vehicle
WITH per AS (SELECT vehicle_id, CAST(COUNT(*) AS DOUBLE) AS n FROM readouts GROUP BY 1), rng AS (
  SELECT CASE WHEN MIN(n) = MAX(n) THEN MIN(n) - 0.5 ELSE MIN(n) END AS lo,
         CASE WHEN MIN(n) = MAX(n) THEN MAX(n) + 0.5 ELSE MAX(n) END AS hi FROM per
), b AS (
  SELECT LEAST(CAST(FLOOR((n - lo) / ((hi - lo) / 50)) AS INTEGER), 49) AS bin FROM per, rng
), present AS (SELECT DISTINCT 1 AS one FROM per),
grid AS (SELECT CAST(i AS INTEGER) AS bin FROM present, range(0, 50) r(i))
SELECT grid.bin, lo + grid.bin * ((hi - lo) / 50) AS lower, lo + (grid.bin + 1) * ((hi - lo) / 50) AS upper,
       CAST((SELECT COUNT(*) FROM b WHERE b.bin = grid.bin) AS BIGINT) AS vehicles
FROM grid, rng
