-- per vehicle and bin column: mean, sample std, min, max of present values
WITH p AS (
  SELECT vehicle_id, u.bin, CASE WHEN isnan(u.v) OR isinf(u.v) THEN NULL ELSE u.v END AS v
  FROM readouts, LATERAL (SELECT UNNEST(['s167_0', 's167_1', 's167_2', 's167_3', 's167_4', 's167_5', 's167_6', 's167_7', 's167_8', 's167_9', 's272_0', 's272_1', 's272_2', 's272_3', 's272_4', 's272_5', 's272_6', 's272_7', 's272_8', 's272_9', 's291_0', 's291_1', 's291_2', 's291_3', 's291_4', 's291_5', 's291_6', 's291_7', 's291_8', 's291_9', 's291_10', 's158_0', 's158_1', 's158_2', 's158_3', 's158_4', 's158_5', 's158_6', 's158_7', 's158_8', 's158_9', 's459_0', 's459_1', 's459_2', 's459_3', 's459_4', 's459_5', 's459_6', 's459_7', 's459_8', 's459_9', 's459_10', 's459_11', 's459_12', 's459_13', 's459_14', 's459_15', 's459_16', 's459_17', 's459_18', 's459_19', 's397_0', 's397_1', 's397_2', 's397_3', 's397_4', 's397_5', 's397_6', 's397_7', 's397_8', 's397_9', 's397_10', 's397_11', 's397_12', 's397_13', 's397_14', 's397_15', 's397_16', 's397_17', 's397_18', 's397_19', 's397_20', 's397_21', 's397_22', 's397_23', 's397_24', 's397_25', 's397_26', 's397_27', 's397_28', 's397_29', 's397_30', 's397_31', 's397_32', 's397_33', 's397_34', 's397_35']) AS bin, UNNEST([s167_0, s167_1, s167_2, s167_3, s167_4, s167_5, s167_6, s167_7, s167_8, s167_9, s272_0, s272_1, s272_2, s272_3, s272_4, s272_5, s272_6, s272_7, s272_8, s272_9, s291_0, s291_1, s291_2, s291_3, s291_4, s291_5, s291_6, s291_7, s291_8, s291_9, s291_10, s158_0, s158_1, s158_2, s158_3, s158_4, s158_5, s158_6, s158_7, s158_8, s158_9, s459_0, s459_1, s459_2, s459_3, s459_4, s459_5, s459_6, s459_7, s459_8, s459_9, s459_10, s459_11, s459_12, s459_13, s459_14, s459_15, s459_16, s459_17, s459_18, s459_19, s397_0, s397_1, s397_2, s397_3, s397_4, s397_5, s397_6, s397_7, s397_8, s397_9, s397_10, s397_11, s397_12, s397_13, s397_14, s397_15, s397_16, s397_17, s397_18, s397_19, s397_20, s397_21, s397_22, s397_23, s397_24, s397_25, s397_26, s397_27, s397_28, s397_29, s397_30, s397_31, s397_32, s397_33, s397_34, s397_35]) AS v) u
)
SELECT vehicle_id, bin, AVG(v) AS mean, STDDEV_SAMP(v) AS std, MIN(v) AS min, MAX(v) AS max FROM p GROUP BY 1, 2
