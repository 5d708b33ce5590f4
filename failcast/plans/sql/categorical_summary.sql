-- per specification column: non-missing count, distinct codes, most frequent code (smallest on ties)
WITH p AS (
  SELECT u.column_name, u.v FROM specs,
  LATERAL (SELECT UNNEST(['split', 'Spec_0', 'Spec_1', 'Spec_2', 'Spec_3', 'Spec_4', 'Spec_5', 'Spec_6', 'Spec_7']) AS column_name, UNNEST([split, Spec_0, Spec_1, Spec_2, Spec_3, Spec_4, Spec_5, Spec_6, Spec_7]) AS v) u
), c AS (SELECT column_name, v, COUNT(*) AS n FROM p WHERE v IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY column_name ORDER BY n DESC, v) AS k FROM c),
names AS (SELECT UNNEST(['split', 'Spec_0', 'Spec_1', 'Spec_2', 'Spec_3', 'Spec_4', 'Spec_5', 'Spec_6', 'Spec_7']) AS column_name)
SELECT names.column_name, CAST(COALESCE(SUM(n), 0) AS BIGINT) AS count, CAST(COUNT(v) AS BIGINT) AS unique,
       MAX(CASE WHEN k = 1 THEN v END) AS top, CAST(MAX(CASE WHEN k = 1 THEN n END) AS BIGINT) AS freq
FROM names LEFT JOIN r USING (column_name) GROUP BY 1
