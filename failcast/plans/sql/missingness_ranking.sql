-- the 20 readout columns with the largest share of NULL or NaN cells
WITH p AS (
  SELECT u.column_name, u.m FROM readouts,
  LATERAL (SELECT UNNEST(['vehicle_id', 'split', 'time_step', 's171_0', 's666_0', 's427_0', 's837_0', 's309_0', 's835_0', 's370_0', 's100_0', 's167_0', 's167_1', 's167_2', 's167_3', 's167_4', 's167_5', 's167_6', 's167_7', 's167_8', 's167_9', 's272_0', 's272_1', 's272_2', 's272_3', 's272_4', 's272_5', 's272_6', 's272_7', 's272_8', 's272_9', 's291_0', 's291_1', 's291_2', 's291_3', 's291_4', 's291_5', 's291_6', 's291_7', 's291_8', 's291_9', 's291_10', 's158_0', 's158_1', 's158_2', 's158_3', 's158_4', 's158_5', 's158_6', 's158_7', 's158_8', 's158_9', 's459_0', 's459_1', 's459_2', 's459_3', 's459_4', 's459_5', 's459_6', 's459_7', 's459_8', 's459_9', 's459_10', 's459_11', 's459_12', 's459_13', 's459_14', 's459_15', 's459_16', 's459_17', 's459_18', 's459_19', 's397_0', 's397_1', 's397_2', 's397_3', 's397_4', 's397_5', 's397_6', 's397_7', 's397_8', 's397_9', 's397_10', 's397_11', 's397_12', 's397_13', 's397_14', 's397_15', 's397_16', 's397_17', 's397_18', 's397_19', 's397_20', 's397_21', 's397_22', 's397_23', 's397_24', 's397_25', 's397_26', 's397_27', 's397_28', 's397_29', 's397_30', 's397_31', 's397_32', 's397_33', 's397_34', 's397_35']) AS column_name, UNNEST([CASE WHEN vehicle_id IS NULL THEN 1 ELSE 0 END, CASE WHEN split IS NULL THEN 1 ELSE 0 END, CASE WHEN time_step IS NULL OR isnan(time_step) THEN 1 ELSE 0 END, CASE WHEN s171_0 IS NULL OR isnan(s171_0) THEN 1 ELSE 0 END, CASE WHEN s666_0 IS NULL OR isnan(s666_0) THEN 1 ELSE 0 END, CASE WHEN s427_0 IS NULL OR isnan(s427_0) THEN 1 ELSE 0 END, CASE WHEN s837_0 IS NULL OR isnan(s837_0) THEN 1 ELSE 0 END, CASE WHEN s309_0 IS NULL OR isnan(s309_0) THEN 1 ELSE 0 END, CASE WHEN s835_0 IS NULL OR isnan(s835_0) THEN 1 ELSE 0 END, CASE WHEN s370_0 IS NULL OR isnan(s370_0) THEN 1 ELSE 0 END, CASE WHEN s100_0 IS NULL OR isnan(s100_0) THEN 1 ELSE 0 END, CASE WHEN s167_0 IS NULL OR isnan(s167_0) THEN 1 ELSE 0 END, CASE WHEN s167_1 IS NULL OR isnan(s167_1) THEN 1 ELSE 0 END, CASE WHEN s167_2 IS NULL OR isnan(s167_2) THEN 1 ELSE 0 END, CASE WHEN s167_3 IS NULL OR isnan(s167_3) THEN 1 ELSE 0 END, CASE WHEN s167_4 IS NULL OR isnan(s167_4) THEN 1 ELSE 0 END, CASE WHEN s167_5 IS NULL OR isnan(s167_5) THEN 1 ELSE 0 END, CASE WHEN s167_6 IS NULL OR isnan(s167_6) THEN 1 ELSE 0 END, CASE WHEN s167_7 IS NULL OR isnan(s167_7) THEN 1 ELSE 0 END, CASE WHEN s167_8 IS NULL OR isnan(s167_8) THEN 1 ELSE 0 END, CASE WHEN s167_9 IS NULL OR isnan(s167_9) THEN 1 ELSE 0 END, CASE WHEN s272_0 IS NULL OR isnan(s272_0) THEN 1 ELSE 0 END, CASE WHEN s272_1 IS NULL OR isnan(s272_1) THEN 1 ELSE 0 END, CASE WHEN s272_2 IS NULL OR isnan(s272_2) THEN 1 ELSE 0 END, CASE WHEN s272_3 IS NULL OR isnan(s272_3) THEN 1 ELSE 0 END, CASE WHEN s272_4 IS NULL OR isnan(s272_4) THEN 1 ELSE 0 END, CASE WHEN s272_5 IS NULL OR isnan(s272_5) THEN 1 ELSE 0 END, CASE WHEN s272_6 IS NULL OR isnan(s272_6) THEN 1 ELSE 0 END, CASE WHEN s272_7 IS NULL OR isnan(s272_7) THEN 1 ELSE 0 END, CASE WHEN s272_8 IS NULL OR isnan(s272_8) THEN 1 ELSE 0 END, CASE WHEN s272_9 IS NULL OR isnan(s272_9) THEN 1 ELSE 0 END, CASE WHEN s291_0 IS NULL OR isnan(s291_0) THEN 1 ELSE 0 END, CASE WHEN s291_1 IS NULL OR isnan(s291_1) THEN 1 ELSE 0 END, CASE WHEN s291_2 IS NULL OR isnan(s291_2) THEN 1 ELSE 0 END, CASE WHEN s291_3 IS NULL OR isnan(s291_3) THEN 1 ELSE 0 END, CASE WHEN s291_4 IS NULL OR isnan(s291_4) THEN 1 ELSE 0 END, CASE WHEN s291_5 IS NULL OR isnan(s291_5) THEN 1 ELSE 0 END, CASE WHEN s291_6 IS NULL OR isnan(s291_6) THEN 1 ELSE 0 END, CASE WHEN s291_7 IS NULL OR isnan(s291_7) THEN 1 ELSE 0 END, CASE WHEN s291_8 IS NULL OR isnan(s291_8) THEN 1 ELSE 0 END, CASE WHEN s291_9 IS NULL OR isnan(s291_9) THEN 1 ELSE 0 END, CASE WHEN s291_10 IS NULL OR isnan(s291_10) THEN 1 ELSE 0 END, CASE WHEN s158_0 IS NULL OR isnan(s158_0) THEN 1 ELSE 0 END, CASE WHEN s158_1 IS NULL OR isnan(s158_1) THEN 1 ELSE 0 END, CASE WHEN s158_2 IS NULL OR isnan(s158_2) THEN 1 ELSE 0 END, CASE WHEN s158_3 IS NULL OR isnan(s158_3) THEN 1 ELSE 0 END, CASE WHEN s158_4 IS NULL OR isnan(s158_4) THEN 1 ELSE 0 END, CASE WHEN s158_5 IS NULL OR isnan(s158_5) THEN 1 ELSE 0 END, CASE WHEN s158_6 IS NULL OR isnan(s158_6) THEN 1 ELSE 0 END, CASE WHEN s158_7 IS NULL OR isnan(s158_7) THEN 1 ELSE 0 END, CASE WHEN s158_8 IS NULL OR isnan(s158_8) THEN 1 ELSE 0 END, CASE WHEN s158_9 IS NULL OR isnan(s158_9) THEN 1 ELSE 0 END, CASE WHEN s459_0 IS NULL OR isnan(s459_0) THEN 1 ELSE 0 END, CASE WHEN s459_1 IS NULL OR isnan(s459_1) THEN 1 ELSE 0 END, CASE WHEN s459_2 IS NULL OR isnan(s459_2) THEN 1 ELSE 0 END, CASE WHEN s459_3 IS NULL OR isnan(s459_3) THEN 1 ELSE 0 END, CASE WHEN s459_4 IS NULL OR isnan(s459_4) THEN 1 ELSE 0 END, CASE WHEN s459_5 IS NULL OR isnan(s459_5) THEN 1 ELSE 0 END, CASE WHEN s459_6 IS NULL OR isnan(s459_6) THEN 1 ELSE 0 END, CASE WHEN s459_7 IS NULL OR isnan(s459_7) THEN 1 ELSE 0 END, CASE WHEN s459_8 IS NULL OR isnan(s459_8) THEN 1 ELSE 0 END, CASE WHEN s459_9 IS NULL OR isnan(s459_9) THEN 1 ELSE 0 END, CASE WHEN s459_10 IS NULL OR isnan(s459_10) THEN 1 ELSE 0 END, CASE WHEN s459_11 IS NULL OR isnan(s459_11) THEN 1 ELSE 0 END, CASE WHEN s459_12 IS NULL OR isnan(s459_12) THEN 1 ELSE 0 END, CASE WHEN s459_13 IS NULL OR isnan(s459_13) THEN 1 ELSE 0 END, CASE WHEN s459_14 IS NULL OR isnan(s459_14) THEN 1 ELSE 0 END, CASE WHEN s459_15 IS NULL OR isnan(s459_15) THEN 1 ELSE 0 END, CASE WHEN s459_16 IS NULL OR isnan(s459_16) THEN 1 ELSE 0 END, CASE WHEN s459_17 IS NULL OR isnan(s459_17) THEN 1 ELSE 0 END, CASE WHEN s459_18 IS NULL OR isnan(s459_18) THEN 1 ELSE 0 END, CASE WHEN s459_19 IS NULL OR isnan(s459_19) THEN 1 ELSE 0 END, CASE WHEN s397_0 IS NULL OR isnan(s397_0) THEN 1 ELSE 0 END, CASE WHEN s397_1 IS NULL OR isnan(s397_1) THEN 1 ELSE 0 END, CASE WHEN s397_2 IS NULL OR isnan(s397_2) THEN 1 ELSE 0 END, CASE WHEN s397_3 IS NULL OR isnan(s397_3) THEN 1 ELSE 0 END, CASE WHEN s397_4 IS NULL OR isnan(s397_4) THEN 1 ELSE 0 END, CASE WHEN s397_5 IS NULL OR isnan(s397_5) THEN 1 ELSE 0 END, CASE WHEN s397_6 IS NULL OR isnan(s397_6) THEN 1 ELSE 0 END, CASE WHEN s397_7 IS NULL OR isnan(s397_7) THEN 1 ELSE 0 END, CASE WHEN s397_8 IS NULL OR isnan(s397_8) THEN 1 ELSE 0 END, CASE WHEN s397_9 IS NULL OR isnan(s397_9) THEN 1 ELSE 0 END, CASE WHEN s397_10 IS NULL OR isnan(s397_10) THEN 1 ELSE 0 END, CASE WHEN s397_11 IS NULL OR isnan(s397_11) THEN 1 ELSE 0 END, CASE WHEN s397_12 IS NULL OR isnan(s397_12) THEN 1 ELSE 0 END, CASE WHEN s397_13 IS NULL OR isnan(s397_13) THEN 1 ELSE 0 END, CASE WHEN s397_14 IS NULL OR isnan(s397_14) THEN 1 ELSE 0 END, CASE WHEN s397_15 IS NULL OR isnan(s397_15) THEN 1 ELSE 0 END, CASE WHEN s397_16 IS NULL OR isnan(s397_16) THEN 1 ELSE 0 END, CASE WHEN s397_17 IS NULL OR isnan(s397_17) THEN 1 ELSE 0 END, CASE WHEN s397_18 IS NULL OR isnan(s397_18) THEN 1 ELSE 0 END, CASE WHEN s397_19 IS NULL OR isnan(s397_19) THEN 1 ELSE 0 END, CASE WHEN s397_20 IS NULL OR isnan(s397_20) THEN 1 ELSE 0 END, CASE WHEN s397_21 IS NULL OR isnan(s397_21) THEN 1 ELSE 0 END, CASE WHEN s397_22 IS NULL OR isnan(s397_22) THEN 1 ELSE 0 END, CASE WHEN s397_23 IS NULL OR isnan(s397_23) THEN 1 ELSE 0 END, CASE WHEN s397_24 IS NULL OR isnan(s397_24) THEN 1 ELSE 0 END, CASE WHEN s397_25 IS NULL OR isnan(s397_25) THEN 1 ELSE 0 END, CASE WHEN s397_26 IS NULL OR isnan(s397_26) THEN 1 ELSE 0 END, CASE WHEN s397_27 IS NULL OR isnan(s397_27) THEN 1 ELSE 0 END, CASE WHEN s397_28 IS NULL OR isnan(s397_28) THEN 1 ELSE 0 END, CASE WHEN s397_29 IS NULL OR isnan(s397_29) THEN 1 ELSE 0 END, CASE WHEN s397_30 IS NULL OR isnan(s397_30) THEN 1 ELSE 0 END, CASE WHEN s397_31 IS NULL OR isnan(s397_31) THEN 1 ELSE 0 END, CASE WHEN s397_32 IS NULL OR isnan(s397_32) THEN 1 ELSE 0 END, CASE WHEN s397_33 IS NULL OR isnan(s397_33) THEN 1 ELSE 0 END, CASE WHEN s397_34 IS NULL OR isnan(s397_34) THEN 1 ELSE 0 END, CASE WHEN s397_35 IS NULL OR isnan(s397_35) THEN 1 ELSE 0 END]) AS m) u
), a AS (SELECT column_name, SUM(m) AS missing, SUM(m) * 1.0 / COUNT(*) AS fraction FROM p GROUP BY 1)
SELECT CAST(rank AS INTEGER) AS rank, column_name, CAST(missing AS BIGINT) AS missing, fraction FROM (
  SELECT *, ROW_NUMBER() OVER (ORDER BY fraction DESC, column_name) AS rank FROM a
) WHERE rank <= 20
