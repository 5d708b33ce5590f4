-- per value column: NULL, NaN and infinite cells; '*' counts rows with any of them
WITH p AS (
  SELECT rid, u.col, u.v FROM (SELECT ROW_NUMBER() OVER () AS rid, * FROM readouts) t, LATERAL (SELECT UNNEST(['time_step', 's171_0', 's666_0', 's427_0', 's837_0', 's309_0', 's835_0', 's370_0', 's100_0', 's167_0', 's167_1', 's167_2', 's167_3', 's167_4', 's167_5', 's167_6', 's167_7', 's167_8', 's167_9', 's272_0', 's272_1', 's272_2', 's272_3', 's272_4', 's272_5', 's272_6', 's272_7', 's272_8', 's272_9', 's291_0', 's291_1', 's291_2', 's291_3', 's291_4', 's291_5', 's291_6', 's291_7', 's291_8', 's291_9', 's291_10', 's158_0', 's158_1', 's158_2', 's158_3', 's158_4', 's158_5', 's158_6', 's158_7', 's158_8', 's158_9', 's459_0', 's459_1', 's459_2', 's459_3', 's459_4', 's459_5', 's459_6', 's459_7', 's459_8', 's459_9', 's459_10', 's459_11', 's459_12', 's459_13', 's459_14', 's459_15', 's459_16', 's459_17', 's459_18', 's459_19', 's397_0', 's397_1', 's397_2', 's397_3', 's397_4', 's397_5', 's397_6', 's397_7', 's397_8', 's397_9', 's397_10', 's397_11', 's397_12', 's397_13', 's397_14', 's397_15', 's397_16', 's397_17', 's397_18', 's397_19', 's397_20', 's397_21', 's397_22', 's397_23', 's397_24', 's397_25', 's397_26', 's397_27', 's397_28', 's397_29', 's397_30', 's397_31', 's397_32', 's397_33', 's397_34', 's397_35']) AS col, UNNEST([CAST(time_step AS DOUBLE), CAST(s171_0 AS DOUBLE), CAST(s666_0 AS DOUBLE), CAST(s427_0 AS DOUBLE), CAST(s837_0 AS DOUBLE), CAST(s309_0 AS DOUBLE), CAST(s835_0 AS DOUBLE), CAST(s370_0 AS DOUBLE), CAST(s100_0 AS DOUBLE), CAST(s167_0 AS DOUBLE), CAST(s167_1 AS DOUBLE), CAST(s167_2 AS DOUBLE), CAST(s167_3 AS DOUBLE), CAST(s167_4 AS DOUBLE), CAST(s167_5 AS DOUBLE), CAST(s167_6 AS DOUBLE), CAST(s167_7 AS DOUBLE), CAST(s167_8 AS DOUBLE), CAST(s167_9 AS DOUBLE), CAST(s272_0 AS DOUBLE), CAST(s272_1 AS DOUBLE), CAST(s272_2 AS DOUBLE), CAST(s272_3 AS DOUBLE), CAST(s272_4 AS DOUBLE), CAST(s272_5 AS DOUBLE), CAST(s272_6 AS DOUBLE), CAST(s272_7 AS DOUBLE), CAST(s272_8 AS DOUBLE), CAST(s272_9 AS DOUBLE), CAST(s291_0 AS DOUBLE), CAST(s291_1 AS DOUBLE), CAST(s291_2 AS DOUBLE), CAST(s291_3 AS DOUBLE), CAST(s291_4 AS DOUBLE), CAST(s291_5 AS DOUBLE), CAST(s291_6 AS DOUBLE), CAST(s291_7 AS DOUBLE), CAST(s291_8 AS DOUBLE), CAST(s291_9 AS DOUBLE), CAST(s291_10 AS DOUBLE), CAST(s158_0 AS DOUBLE), CAST(s158_1 AS DOUBLE), CAST(s158_2 AS DOUBLE), CAST(s158_3 AS DOUBLE), CAST(s158_4 AS DOUBLE), CAST(s158_5 AS DOUBLE), CAST(s158_6 AS DOUBLE), CAST(s158_7 AS DOUBLE), CAST(s158_8 AS DOUBLE), CAST(s158_9 AS DOUBLE), CAST(s459_0 AS DOUBLE), CAST(s459_1 AS DOUBLE), CAST(s459_2 AS DOUBLE), CAST(s459_3 AS DOUBLE), CAST(s459_4 AS DOUBLE), CAST(s459_5 AS DOUBLE), CAST(s459_6 AS DOUBLE), CAST(s459_7 AS DOUBLE), CAST(s459_8 AS DOUBLE), CAST(s459_9 AS DOUBLE), CAST(s459_10 AS DOUBLE), CAST(s459_11 AS DOUBLE), CAST(s459_12 AS DOUBLE), CAST(s459_13 AS DOUBLE), CAST(s459_14 AS DOUBLE), CAST(s459_15 AS DOUBLE), CAST(s459_16 AS DOUBLE), CAST(s459_17 AS DOUBLE), CAST(s459_18 AS DOUBLE), CAST(s459_19 AS DOUBLE), CAST(s397_0 AS DOUBLE), CAST(s397_1 AS DOUBLE), CAST(s397_2 AS DOUBLE), CAST(s397_3 AS DOUBLE), CAST(s397_4 AS DOUBLE), CAST(s397_5 AS DOUBLE), CAST(s397_6 AS DOUBLE), CAST(s397_7 AS DOUBLE), CAST(s397_8 AS DOUBLE), CAST(s397_9 AS DOUBLE), CAST(s397_10 AS DOUBLE), CAST(s397_11 AS DOUBLE), CAST(s397_12 AS DOUBLE), CAST(s397_13 AS DOUBLE), CAST(s397_14 AS DOUBLE), CAST(s397_15 AS DOUBLE), CAST(s397_16 AS DOUBLE), CAST(s397_17 AS DOUBLE), CAST(s397_18 AS DOUBLE), CAST(s397_19 AS DOUBLE), CAST(s397_20 AS DOUBLE), CAST(s397_21 AS DOUBLE), CAST(s397_22 AS DOUBLE), CAST(s397_23 AS DOUBLE), CAST(s397_24 AS DOUBLE), CAST(s397_25 AS DOUBLE), CAST(s397_26 AS DOUBLE), CAST(s397_27 AS DOUBLE), CAST(s397_28 AS DOUBLE), CAST(s397_29 AS DOUBLE), CAST(s397_30 AS DOUBLE), CAST(s397_31 AS DOUBLE), CAST(s397_32 AS DOUBLE), CAST(s397_33 AS DOUBLE), CAST(s397_34 AS DOUBLE), CAST(s397_35 AS DOUBLE)]) AS v) u
), k AS (
  SELECT rid, col, CASE WHEN v IS NULL THEN 1 ELSE 0 END AS n,
         CASE WHEN v IS NOT NULL AND isnan(v) THEN 1 ELSE 0 END AS a,
         CASE WHEN v IS NOT NULL AND isinf(v) THEN 1 ELSE 0 END AS i FROM p
), r AS (SELECT COUNT(*) AS rows FROM readouts)
SELECT col AS "column", (SELECT rows FROM r) AS rows, CAST(SUM(n) AS BIGINT) AS nulls, CAST(SUM(a) AS BIGINT) AS nans,
       CAST(SUM(i) AS BIGINT) AS infinities, CAST(SUM(n + a + i) AS BIGINT) AS missing
FROM k GROUP BY col
UNION ALL
SELECT '*', (SELECT rows FROM r), CAST(SUM(n) AS BIGINT), CAST(SUM(a) AS BIGINT), CAST(SUM(i) AS BIGINT),
       CAST(COUNT(DISTINCT CASE WHEN n + a + i > 0 THEN rid END) AS BIGINT) FROM k
