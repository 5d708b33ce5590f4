-- per vehicle, family and measure: mean, sample std, min, max of the per-row values
WITH m AS (
SELECT vehicle_id, time_step, u.family, u.tc[1] AS total, u.tc[2] AS centroid
  FROM readouts, LATERAL (SELECT UNNEST(['s167', 's272', 's291', 's158', 's459', 's397']) AS family,
                                 UNNEST([[(COALESCE(CASE WHEN isnan(s167_0) OR isinf(s167_0) THEN NULL ELSE s167_0 END, 0) + COALESCE(CASE WHEN isnan(s167_1) OR isinf(s167_1) THEN NULL ELSE s167_1 END, 0) + COALESCE(CASE WHEN isnan(s167_2) OR isinf(s167_2) THEN NULL ELSE s167_2 END, 0) + COALESCE(CASE WHEN isnan(s167_3) OR isinf(s167_3) THEN NULL ELSE s167_3 END, 0) + COALESCE(CASE WHEN isnan(s167_4) OR isinf(s167_4) THEN NULL ELSE s167_4 END, 0) + COALESCE(CASE WHEN isnan(s167_5) OR isinf(s167_5) THEN NULL ELSE s167_5 END, 0) + COALESCE(CASE WHEN isnan(s167_6) OR isinf(s167_6) THEN NULL ELSE s167_6 END, 0) + COALESCE(CASE WHEN isnan(s167_7) OR isinf(s167_7) THEN NULL ELSE s167_7 END, 0) + COALESCE(CASE WHEN isnan(s167_8) OR isinf(s167_8) THEN NULL ELSE s167_8 END, 0) + COALESCE(CASE WHEN isnan(s167_9) OR isinf(s167_9) THEN NULL ELSE s167_9 END, 0)), CASE WHEN (COALESCE(CASE WHEN isnan(s167_0) OR isinf(s167_0) THEN NULL ELSE s167_0 END, 0) + COALESCE(CASE WHEN isnan(s167_1) OR isinf(s167_1) THEN NULL ELSE s167_1 END, 0) + COALESCE(CASE WHEN isnan(s167_2) OR isinf(s167_2) THEN NULL ELSE s167_2 END, 0) + COALESCE(CASE WHEN isnan(s167_3) OR isinf(s167_3) THEN NULL ELSE s167_3 END, 0) + COALESCE(CASE WHEN isnan(s167_4) OR isinf(s167_4) THEN NULL ELSE s167_4 END, 0) + COALESCE(CASE WHEN isnan(s167_5) OR isinf(s167_5) THEN NULL ELSE s167_5 END, 0) + COALESCE(CASE WHEN isnan(s167_6) OR isinf(s167_6) THEN NULL ELSE s167_6 END, 0) + COALESCE(CASE WHEN isnan(s167_7) OR isinf(s167_7) THEN NULL ELSE s167_7 END, 0) + COALESCE(CASE WHEN isnan(s167_8) OR isinf(s167_8) THEN NULL ELSE s167_8 END, 0) + COALESCE(CASE WHEN isnan(s167_9) OR isinf(s167_9) THEN NULL ELSE s167_9 END, 0)) <> 0 THEN (0 * COALESCE(CASE WHEN isnan(s167_0) OR isinf(s167_0) THEN NULL ELSE s167_0 END, 0) + 1 * COALESCE(CASE WHEN isnan(s167_1) OR isinf(s167_1) THEN NULL ELSE s167_1 END, 0) + 2 * COALESCE(CASE WHEN isnan(s167_2) OR isinf(s167_2) THEN NULL ELSE s167_2 END, 0) + 3 * COALESCE(CASE WHEN isnan(s167_3) OR isinf(s167_3) THEN NULL ELSE s167_3 END, 0) + 4 * COALESCE(CASE WHEN isnan(s167_4) OR isinf(s167_4) THEN NULL ELSE s167_4 END, 0) + 5 * COALESCE(CASE WHEN isnan(s167_5) OR isinf(s167_5) THEN NULL ELSE s167_5 END, 0) + 6 * COALESCE(CASE WHEN isnan(s167_6) OR isinf(s167_6) THEN NULL ELSE s167_6 END, 0) + 7 * COALESCE(CASE WHEN isnan(s167_7) OR isinf(s167_7) THEN NULL ELSE s167_7 END, 0) + 8 * COALESCE(CASE WHEN isnan(s167_8) OR isinf(s167_8) THEN NULL ELSE s167_8 END, 0) + 9 * COALESCE(CASE WHEN isnan(s167_9) OR isinf(s167_9) THEN NULL ELSE s167_9 END, 0)) / (COALESCE(CASE WHEN isnan(s167_0) OR isinf(s167_0) THEN NULL ELSE s167_0 END, 0) + COALESCE(CASE WHEN isnan(s167_1) OR isinf(s167_1) THEN NULL ELSE s167_1 END, 0) + COALESCE(CASE WHEN isnan(s167_2) OR isinf(s167_2) THEN NULL ELSE s167_2 END, 0) + COALESCE(CASE WHEN isnan(s167_3) OR isinf(s167_3) THEN NULL ELSE s167_3 END, 0) + COALESCE(CASE WHEN isnan(s167_4) OR isinf(s167_4) THEN NULL ELSE s167_4 END, 0) + COALESCE(CASE WHEN isnan(s167_5) OR isinf(s167_5) THEN NULL ELSE s167_5 END, 0) + COALESCE(CASE WHEN isnan(s167_6) OR isinf(s167_6) THEN NULL ELSE s167_6 END, 0) + COALESCE(CASE WHEN isnan(s167_7) OR isinf(s167_7) THEN NULL ELSE s167_7 END, 0) + COALESCE(CASE WHEN isnan(s167_8) OR isinf(s167_8) THEN NULL ELSE s167_8 END, 0) + COALESCE(CASE WHEN isnan(s167_9) OR isinf(s167_9) THEN NULL ELSE s167_9 END, 0)) END], [(COALESCE(CASE WHEN isnan(s272_0) OR isinf(s272_0) THEN NULL ELSE s272_0 END, 0) + COALESCE(CASE WHEN isnan(s272_1) OR isinf(s272_1) THEN NULL ELSE s272_1 END, 0) + COALESCE(CASE WHEN isnan(s272_2) OR isinf(s272_2) THEN NULL ELSE s272_2 END, 0) + COALESCE(CASE WHEN isnan(s272_3) OR isinf(s272_3) THEN NULL ELSE s272_3 END, 0) + COALESCE(CASE WHEN isnan(s272_4) OR isinf(s272_4) THEN NULL ELSE s272_4 END, 0) + COALESCE(CASE WHEN isnan(s272_5) OR isinf(s272_5) THEN NULL ELSE s272_5 END, 0) + COALESCE(CASE WHEN isnan(s272_6) OR isinf(s272_6) THEN NULL ELSE s272_6 END, 0) + COALESCE(CASE WHEN isnan(s272_7) OR isinf(s272_7) THEN NULL ELSE s272_7 END, 0) + COALESCE(CASE WHEN isnan(s272_8) OR isinf(s272_8) THEN NULL ELSE s272_8 END, 0) + COALESCE(CASE WHEN isnan(s272_9) OR isinf(s272_9) THEN NULL ELSE s272_9 END, 0)), CASE WHEN (COALESCE(CASE WHEN isnan(s272_0) OR isinf(s272_0) THEN NULL ELSE s272_0 END, 0) + COALESCE(CASE WHEN isnan(s272_1) OR isinf(s272_1) THEN NULL ELSE s272_1 END, 0) + COALESCE(CASE WHEN isnan(s272_2) OR isinf(s272_2) THEN NULL ELSE s272_2 END, 0) + COALESCE(CASE WHEN isnan(s272_3) OR isinf(s272_3) THEN NULL ELSE s272_3 END, 0) + COALESCE(CASE WHEN isnan(s272_4) OR isinf(s272_4) THEN NULL ELSE s272_4 END, 0) + COALESCE(CASE WHEN isnan(s272_5) OR isinf(s272_5) THEN NULL ELSE s272_5 END, 0) + COALESCE(CASE WHEN isnan(s272_6) OR isinf(s272_6) THEN NULL ELSE s272_6 END, 0) + COALESCE(CASE WHEN isnan(s272_7) OR isinf(s272_7) THEN NULL ELSE s272_7 END, 0) + COALESCE(CASE WHEN isnan(s272_8) OR isinf(s272_8) THEN NULL ELSE s272_8 END, 0) + COALESCE(CASE WHEN isnan(s272_9) OR isinf(s272_9) THEN NULL ELSE s272_9 END, 0)) <> 0 THEN (0 * COALESCE(CASE WHEN isnan(s272_0) OR isinf(s272_0) THEN NULL ELSE s272_0 END, 0) + 1 * COALESCE(CASE WHEN isnan(s272_1) OR isinf(s272_1) THEN NULL ELSE s272_1 END, 0) + 2 * COALESCE(CASE WHEN isnan(s272_2) OR isinf(s272_2) THEN NULL ELSE s272_2 END, 0) + 3 * COALESCE(CASE WHEN isnan(s272_3) OR isinf(s272_3) THEN NULL ELSE s272_3 END, 0) + 4 * COALESCE(CASE WHEN isnan(s272_4) OR isinf(s272_4) THEN NULL ELSE s272_4 END, 0) + 5 * COALESCE(CASE WHEN isnan(s272_5) OR isinf(s272_5) THEN NULL ELSE s272_5 END, 0) + 6 * COALESCE(CASE WHEN isnan(s272_6) OR isinf(s272_6) THEN NULL ELSE s272_6 END, 0) + 7 * COALESCE(CASE WHEN isnan(s272_7) OR isinf(s272_7) THEN NULL ELSE s272_7 END, 0) + 8 * COALESCE(CASE WHEN isnan(s272_8) OR isinf(s272_8) THEN NULL ELSE s272_8 END, 0) + 9 * COALESCE(CASE WHEN isnan(s272_9) OR isinf(s272_9) THEN NULL ELSE s272_9 END, 0)) / (COALESCE(CASE WHEN isnan(s272_0) OR isinf(s272_0) THEN NULL ELSE s272_0 END, 0) + COALESCE(CASE WHEN isnan(s272_1) OR isinf(s272_1) THEN NULL ELSE s272_1 END, 0) + COALESCE(CASE WHEN isnan(s272_2) OR isinf(s272_2) THEN NULL ELSE s272_2 END, 0) + COALESCE(CASE WHEN isnan(s272_3) OR isinf(s272_3) THEN NULL ELSE s272_3 END, 0) + COALESCE(CASE WHEN isnan(s272_4) OR isinf(s272_4) THEN NULL ELSE s272_4 END, 0) + COALESCE(CASE WHEN isnan(s272_5) OR isinf(s272_5) THEN NULL ELSE s272_5 END, 0) + COALESCE(CASE WHEN isnan(s272_6) OR isinf(s272_6) THEN NULL ELSE s272_6 END, 0) + COALESCE(CASE WHEN isnan(s272_7) OR isinf(s272_7) THEN NULL ELSE s272_7 END, 0) + COALESCE(CASE WHEN isnan(s272_8) OR isinf(s272_8) THEN NULL ELSE s272_8 END, 0) + COALESCE(CASE WHEN isnan(s272_9) OR isinf(s272_9) THEN NULL ELSE s272_9 END, 0)) END], [(COALESCE(CASE WHEN isnan(s291_0) OR isinf(s291_0) THEN NULL ELSE s291_0 END, 0) + COALESCE(CASE WHEN isnan(s291_1) OR isinf(s291_1) THEN NULL ELSE s291_1 END, 0) + COALESCE(CASE WHEN isnan(s291_2) OR isinf(s291_2) THEN NULL ELSE s291_2 END, 0) + COALESCE(CASE WHEN isnan(s291_3) OR isinf(s291_3) THEN NULL ELSE s291_3 END, 0) + COALESCE(CASE WHEN isnan(s291_4) OR isinf(s291_4) THEN NULL ELSE s291_4 END, 0) + COALESCE(CASE WHEN isnan(s291_5) OR isinf(s291_5) THEN NULL ELSE s291_5 END, 0) + COALESCE(CASE WHEN isnan(s291_6) OR isinf(s291_6) THEN NULL ELSE s291_6 END, 0) + COALESCE(CASE WHEN isnan(s291_7) OR isinf(s291_7) THEN NULL ELSE s291_7 END, 0) + COALESCE(CASE WHEN isnan(s291_8) OR isinf(s291_8) THEN NULL ELSE s291_8 END, 0) + COALESCE(CASE WHEN isnan(s291_9) OR isinf(s291_9) THEN NULL ELSE s291_9 END, 0) + COALESCE(CASE WHEN isnan(s291_10) OR isinf(s291_10) THEN NULL ELSE s291_10 END, 0)), CASE WHEN (COALESCE(CASE WHEN isnan(s291_0) OR isinf(s291_0) THEN NULL ELSE s291_0 END, 0) + COALESCE(CASE WHEN isnan(s291_1) OR isinf(s291_1) THEN NULL ELSE s291_1 END, 0) + COALESCE(CASE WHEN isnan(s291_2) OR isinf(s291_2) THEN NULL ELSE s291_2 END, 0) + COALESCE(CASE WHEN isnan(s291_3) OR isinf(s291_3) THEN NULL ELSE s291_3 END, 0) + COALESCE(CASE WHEN isnan(s291_4) OR isinf(s291_4) THEN NULL ELSE s291_4 END, 0) + COALESCE(CASE WHEN isnan(s291_5) OR isinf(s291_5) THEN NULL ELSE s291_5 END, 0) + COALESCE(CASE WHEN isnan(s291_6) OR isinf(s291_6) THEN NULL ELSE s291_6 END, 0) + COALESCE(CASE WHEN isnan(s291_7) OR isinf(s291_7) THEN NULL ELSE s291_7 END, 0) + COALESCE(CASE WHEN isnan(s291_8) OR isinf(s291_8) THEN NULL ELSE s291_8 END, 0) + COALESCE(CASE WHEN isnan(s291_9) OR isinf(s291_9) THEN NULL ELSE s291_9 END, 0) + COALESCE(CASE WHEN isnan(s291_10) OR isinf(s291_10) THEN NULL ELSE s291_10 END, 0)) <> 0 THEN (0 * COALESCE(CASE WHEN isnan(s291_0) OR isinf(s291_0) THEN NULL ELSE s291_0 END, 0) + 1 * COALESCE(CASE WHEN isnan(s291_1) OR isinf(s291_1) THEN NULL ELSE s291_1 END, 0) + 2 * COALESCE(CASE WHEN isnan(s291_2) OR isinf(s291_2) THEN NULL ELSE s291_2 END, 0) + 3 * COALESCE(CASE WHEN isnan(s291_3) OR isinf(s291_3) THEN NULL ELSE s291_3 END, 0) + 4 * COALESCE(CASE WHEN isnan(s291_4) OR isinf(s291_4) THEN NULL ELSE s291_4 END, 0) + 5 * COALESCE(CASE WHEN isnan(s291_5) OR isinf(s291_5) THEN NULL ELSE s291_5 END, 0) + 6 * COALESCE(CASE WHEN isnan(s291_6) OR isinf(s291_6) THEN NULL ELSE s291_6 END, 0) + 7 * COALESCE(CASE WHEN isnan(s291_7) OR isinf(s291_7) THEN NULL ELSE s291_7 END, 0) + 8 * COALESCE(CASE WHEN isnan(s291_8) OR isinf(s291_8) THEN NULL ELSE s291_8 END, 0) + 9 * COALESCE(CASE WHEN isnan(s291_9) OR isinf(s291_9) THEN NULL ELSE s291_9 END, 0) + 10 * COALESCE(CASE WHEN isnan(s291_10) OR isinf(s291_10) THEN NULL ELSE s291_10 END, 0)) / (COALESCE(CASE WHEN isnan(s291_0) OR isinf(s291_0) THEN NULL ELSE s291_0 END, 0) + COALESCE(CASE WHEN isnan(s291_1) OR isinf(s291_1) THEN NULL ELSE s291_1 END, 0) + COALESCE(CASE WHEN isnan(s291_2) OR isinf(s291_2) THEN NULL ELSE s291_2 END, 0) + COALESCE(CASE WHEN isnan(s291_3) OR isinf(s291_3) THEN NULL ELSE s291_3 END, 0) + COALESCE(CASE WHEN isnan(s291_4) OR isinf(s291_4) THEN NULL ELSE s291_4 END, 0) + COALESCE(CASE WHEN isnan(s291_5) OR isinf(s291_5) THEN NULL ELSE s291_5 END, 0) + COALESCE(CASE WHEN isnan(s291_6) OR isinf(s291_6) THEN NULL ELSE s291_6 END, 0) + COALESCE(CASE WHEN isnan(s291_7) OR isinf(s291_7) THEN NULL ELSE s291_7 END, 0) + COALESCE(CASE WHEN isnan(s291_8) OR isinf(s291_8) THEN NULL ELSE s291_8 END, 0) + COALESCE(CASE WHEN isnan(s291_9) OR isinf(s291_9) THEN NULL ELSE s291_9 END, 0) + COALESCE(CASE WHEN isnan(s291_10) OR isinf(s291_10) THEN NULL ELSE s291_10 END, 0)) END], [(COALESCE(CASE WHEN isnan(s158_0) OR isinf(s158_0) THEN NULL ELSE s158_0 END, 0) + COALESCE(CASE WHEN isnan(s158_1) OR isinf(s158_1) THEN NULL ELSE s158_1 END, 0) + COALESCE(CASE WHEN isnan(s158_2) OR isinf(s158_2) THEN NULL ELSE s158_2 END, 0) + COALESCE(CASE WHEN isnan(s158_3) OR isinf(s158_3) THEN NULL ELSE s158_3 END, 0) + COALESCE(CASE WHEN isnan(s158_4) OR isinf(s158_4) THEN NULL ELSE s158_4 END, 0) + COALESCE(CASE WHEN isnan(s158_5) OR isinf(s158_5) THEN NULL ELSE s158_5 END, 0) + COALESCE(CASE WHEN isnan(s158_6) OR isinf(s158_6) THEN NULL ELSE s158_6 END, 0) + COALESCE(CASE WHEN isnan(s158_7) OR isinf(s158_7) THEN NULL ELSE s158_7 END, 0) + COALESCE(CASE WHEN isnan(s158_8) OR isinf(s158_8) THEN NULL ELSE s158_8 END, 0) + COALESCE(CASE WHEN isnan(s158_9) OR isinf(s158_9) THEN NULL ELSE s158_9 END, 0)), CASE WHEN (COALESCE(CASE WHEN isnan(s158_0) OR isinf(s158_0) THEN NULL ELSE s158_0 END, 0) + COALESCE(CASE WHEN isnan(s158_1) OR isinf(s158_1) THEN NULL ELSE s158_1 END, 0) + COALESCE(CASE WHEN isnan(s158_2) OR isinf(s158_2) THEN NULL ELSE s158_2 END, 0) + COALESCE(CASE WHEN isnan(s158_3) OR isinf(s158_3) THEN NULL ELSE s158_3 END, 0) + COALESCE(CASE WHEN isnan(s158_4) OR isinf(s158_4) THEN NULL ELSE s158_4 END, 0) + COALESCE(CASE WHEN isnan(s158_5) OR isinf(s158_5) THEN NULL ELSE s158_5 END, 0) + COALESCE(CASE WHEN isnan(s158_6) OR isinf(s158_6) THEN NULL ELSE s158_6 END, 0) + COALESCE(CASE WHEN isnan(s158_7) OR isinf(s158_7) THEN NULL ELSE s158_7 END, 0) + COALESCE(CASE WHEN isnan(s158_8) OR isinf(s158_8) THEN NULL ELSE s158_8 END, 0) + COALESCE(CASE WHEN isnan(s158_9) OR isinf(s158_9) THEN NULL ELSE s158_9 END, 0)) <> 0 THEN (0 * COALESCE(CASE WHEN isnan(s158_0) OR isinf(s158_0) THEN NULL ELSE s158_0 END, 0) + 1 * COALESCE(CASE WHEN isnan(s158_1) OR isinf(s158_1) THEN NULL ELSE s158_1 END, 0) + 2 * COALESCE(CASE WHEN isnan(s158_2) OR isinf(s158_2) THEN NULL ELSE s158_2 END, 0) + 3 * COALESCE(CASE WHEN isnan(s158_3) OR isinf(s158_3) THEN NULL ELSE s158_3 END, 0) + 4 * COALESCE(CASE WHEN isnan(s158_4) OR isinf(s158_4) THEN NULL ELSE s158_4 END, 0) + 5 * COALESCE(CASE WHEN isnan(s158_5) OR isinf(s158_5) THEN NULL ELSE s158_5 END, 0) + 6 * COALESCE(CASE WHEN isnan(s158_6) OR isinf(s158_6) THEN NULL ELSE s158_6 END, 0) + 7 * COALESCE(CASE WHEN isnan(s158_7) OR isinf(s158_7) THEN NULL ELSE s158_7 END, 0) + 8 * COALESCE(CASE WHEN isnan(s158_8) OR isinf(s158_8) THEN NULL ELSE s158_8 END, 0) + 9 * COALESCE(CASE WHEN isnan(s158_9) OR isinf(s158_9) THEN NULL ELSE s158_9 END, 0)) / (COALESCE(CASE WHEN isnan(s158_0) OR isinf(s158_0) THEN NULL ELSE s158_0 END, 0) + COALESCE(CASE WHEN isnan(s158_1) OR isinf(s158_1) THEN NULL ELSE s158_1 END, 0) + COALESCE(CASE WHEN isnan(s158_2) OR isinf(s158_2) THEN NULL ELSE s158_2 END, 0) + COALESCE(CASE WHEN isnan(s158_3) OR isinf(s158_3) THEN NULL ELSE s158_3 END, 0) + COALESCE(CASE WHEN isnan(s158_4) OR isinf(s158_4) THEN NULL ELSE s158_4 END, 0) + COALESCE(CASE WHEN isnan(s158_5) OR isinf(s158_5) THEN NULL ELSE s158_5 END, 0) + COALESCE(CASE WHEN isnan(s158_6) OR isinf(s158_6) THEN NULL ELSE s158_6 END, 0) + COALESCE(CASE WHEN isnan(s158_7) OR isinf(s158_7) THEN NULL ELSE s158_7 END, 0) + COALESCE(CASE WHEN isnan(s158_8) OR isinf(s158_8) THEN NULL ELSE s158_8 END, 0) + COALESCE(CASE WHEN isnan(s158_9) OR isinf(s158_9) THEN NULL ELSE s158_9 END, 0)) END], [(COALESCE(CASE WHEN isnan(s459_0) OR isinf(s459_0) THEN NULL ELSE s459_0 END, 0) + COALESCE(CASE WHEN isnan(s459_1) OR isinf(s459_1) THEN NULL ELSE s459_1 END, 0) + COALESCE(CASE WHEN isnan(s459_2) OR isinf(s459_2) THEN NULL ELSE s459_2 END, 0) + COALESCE(CASE WHEN isnan(s459_3) OR isinf(s459_3) THEN NULL ELSE s459_3 END, 0) + COALESCE(CASE WHEN isnan(s459_4) OR isinf(s459_4) THEN NULL ELSE s459_4 END, 0) + COALESCE(CASE WHEN isnan(s459_5) OR isinf(s459_5) THEN NULL ELSE s459_5 END, 0) + COALESCE(CASE WHEN isnan(s459_6) OR isinf(s459_6) THEN NULL ELSE s459_6 END, 0) + COALESCE(CASE WHEN isnan(s459_7) OR isinf(s459_7) THEN NULL ELSE s459_7 END, 0) + COALESCE(CASE WHEN isnan(s459_8) OR isinf(s459_8) THEN NULL ELSE s459_8 END, 0) + COALESCE(CASE WHEN isnan(s459_9) OR isinf(s459_9) THEN NULL ELSE s459_9 END, 0) + COALESCE(CASE WHEN isnan(s459_10) OR isinf(s459_10) THEN NULL ELSE s459_10 END, 0) + COALESCE(CASE WHEN isnan(s459_11) OR isinf(s459_11) THEN NULL ELSE s459_11 END, 0) + COALESCE(CASE WHEN isnan(s459_12) OR isinf(s459_12) THEN NULL ELSE s459_12 END, 0) + COALESCE(CASE WHEN isnan(s459_13) OR isinf(s459_13) THEN NULL ELSE s459_13 END, 0) + COALESCE(CASE WHEN isnan(s459_14) OR isinf(s459_14) THEN NULL ELSE s459_14 END, 0) + COALESCE(CASE WHEN isnan(s459_15) OR isinf(s459_15) THEN NULL ELSE s459_15 END, 0) + COALESCE(CASE WHEN isnan(s459_16) OR isinf(s459_16) THEN NULL ELSE s459_16 END, 0) + COALESCE(CASE WHEN isnan(s459_17) OR isinf(s459_17) THEN NULL ELSE s459_17 END, 0) + COALESCE(CASE WHEN isnan(s459_18) OR isinf(s459_18) THEN NULL ELSE s459_18 END, 0) + COALESCE(CASE WHEN isnan(s459_19) OR isinf(s459_19) THEN NULL ELSE s459_19 END, 0)), CASE WHEN (COALESCE(CASE WHEN isnan(s459_0) OR isinf(s459_0) THEN NULL ELSE s459_0 END, 0) + COALESCE(CASE WHEN isnan(s459_1) OR isinf(s459_1) THEN NULL ELSE s459_1 END, 0) + COALESCE(CASE WHEN isnan(s459_2) OR isinf(s459_2) THEN NULL ELSE s459_2 END, 0) + COALESCE(CASE WHEN isnan(s459_3) OR isinf(s459_3) THEN NULL ELSE s459_3 END, 0) + COALESCE(CASE WHEN isnan(s459_4) OR isinf(s459_4) THEN NULL ELSE s459_4 END, 0) + COALESCE(CASE WHEN isnan(s459_5) OR isinf(s459_5) THEN NULL ELSE s459_5 END, 0) + COALESCE(CASE WHEN isnan(s459_6) OR isinf(s459_6) THEN NULL ELSE s459_6 END, 0) + COALESCE(CASE WHEN isnan(s459_7) OR isinf(s459_7) THEN NULL ELSE s459_7 END, 0) + COALESCE(CASE WHEN isnan(s459_8) OR isinf(s459_8) THEN NULL ELSE s459_8 END, 0) + COALESCE(CASE WHEN isnan(s459_9) OR isinf(s459_9) THEN NULL ELSE s459_9 END, 0) + COALESCE(CASE WHEN isnan(s459_10) OR isinf(s459_10) THEN NULL ELSE s459_10 END, 0) + COALESCE(CASE WHEN isnan(s459_11) OR isinf(s459_11) THEN NULL ELSE s459_11 END, 0) + COALESCE(CASE WHEN isnan(s459_12) OR isinf(s459_12) THEN NULL ELSE s459_12 END, 0) + COALESCE(CASE WHEN isnan(s459_13) OR isinf(s459_13) THEN NULL ELSE s459_13 END, 0) + COALESCE(CASE WHEN isnan(s459_14) OR isinf(s459_14) THEN NULL ELSE s459_14 END, 0) + COALESCE(CASE WHEN isnan(s459_15) OR isinf(s459_15) THEN NULL ELSE s459_15 END, 0) + COALESCE(CASE WHEN isnan(s459_16) OR isinf(s459_16) THEN NULL ELSE s459_16 END, 0) + COALESCE(CASE WHEN isnan(s459_17) OR isinf(s459_17) THEN NULL ELSE s459_17 END, 0) + COALESCE(CASE WHEN isnan(s459_18) OR isinf(s459_18) THEN NULL ELSE s459_18 END, 0) + COALESCE(CASE WHEN isnan(s459_19) OR isinf(s459_19) THEN NULL ELSE s459_19 END, 0)) <> 0 THEN (0 * COALESCE(CASE WHEN isnan(s459_0) OR isinf(s459_0) THEN NULL ELSE s459_0 END, 0) + 1 * COALESCE(CASE WHEN isnan(s459_1) OR isinf(s459_1) THEN NULL ELSE s459_1 END, 0) + 2 * COALESCE(CASE WHEN isnan(s459_2) OR isinf(s459_2) THEN NULL ELSE s459_2 END, 0) + 3 * COALESCE(CASE WHEN isnan(s459_3) OR isinf(s459_3) THEN NULL ELSE s459_3 END, 0) + 4 * COALESCE(CASE WHEN isnan(s459_4) OR isinf(s459_4) THEN NULL ELSE s459_4 END, 0) + 5 * COALESCE(CASE WHEN isnan(s459_5) OR isinf(s459_5) THEN NULL ELSE s459_5 END, 0) + 6 * COALESCE(CASE WHEN isnan(s459_6) OR isinf(s459_6) THEN NULL ELSE s459_6 END, 0) + 7 * COALESCE(CASE WHEN isnan(s459_7) OR isinf(s459_7) THEN NULL ELSE s459_7 END, 0) + 8 * COALESCE(CASE WHEN isnan(s459_8) OR isinf(s459_8) THEN NULL ELSE s459_8 END, 0) + 9 * COALESCE(CASE WHEN isnan(s459_9) OR isinf(s459_9) THEN NULL ELSE s459_9 END, 0) + 10 * COALESCE(CASE WHEN isnan(s459_10) OR isinf(s459_10) THEN NULL ELSE s459_10 END, 0) + 11 * COALESCE(CASE WHEN isnan(s459_11) OR isinf(s459_11) THEN NULL ELSE s459_11 END, 0) + 12 * COALESCE(CASE WHEN isnan(s459_12) OR isinf(s459_12) THEN NULL ELSE s459_12 END, 0) + 13 * COALESCE(CASE WHEN isnan(s459_13) OR isinf(s459_13) THEN NULL ELSE s459_13 END, 0) + 14 * COALESCE(CASE WHEN isnan(s459_14) OR isinf(s459_14) THEN NULL ELSE s459_14 END, 0) + 15 * COALESCE(CASE WHEN isnan(s459_15) OR isinf(s459_15) THEN NULL ELSE s459_15 END, 0) + 16 * COALESCE(CASE WHEN isnan(s459_16) OR isinf(s459_16) THEN NULL ELSE s459_16 END, 0) + 17 * COALESCE(CASE WHEN isnan(s459_17) OR isinf(s459_17) THEN NULL ELSE s459_17 END, 0) + 18 * COALESCE(CASE WHEN isnan(s459_18) OR isinf(s459_18) THEN NULL ELSE s459_18 END, 0) + 19 * COALESCE(CASE WHEN isnan(s459_19) OR isinf(s459_19) THEN NULL ELSE s459_19 END, 0)) / (COALESCE(CASE WHEN isnan(s459_0) OR isinf(s459_0) THEN NULL ELSE s459_0 END, 0) + COALESCE(CASE WHEN isnan(s459_1) OR isinf(s459_1) THEN NULL ELSE s459_1 END, 0) + COALESCE(CASE WHEN isnan(s459_2) OR isinf(s459_2) THEN NULL ELSE s459_2 END, 0) + COALESCE(CASE WHEN isnan(s459_3) OR isinf(s459_3) THEN NULL ELSE s459_3 END, 0) + COALESCE(CASE WHEN isnan(s459_4) OR isinf(s459_4) THEN NULL ELSE s459_4 END, 0) + COALESCE(CASE WHEN isnan(s459_5) OR isinf(s459_5) THEN NULL ELSE s459_5 END, 0) + COALESCE(CASE WHEN isnan(s459_6) OR isinf(s459_6) THEN NULL ELSE s459_6 END, 0) + COALESCE(CASE WHEN isnan(s459_7) OR isinf(s459_7) THEN NULL ELSE s459_7 END, 0) + COALESCE(CASE WHEN isnan(s459_8) OR isinf(s459_8) THEN NULL ELSE s459_8 END, 0) + COALESCE(CASE WHEN isnan(s459_9) OR isinf(s459_9) THEN NULL ELSE s459_9 END, 0) + COALESCE(CASE WHEN isnan(s459_10) OR isinf(s459_10) THEN NULL ELSE s459_10 END, 0) + COALESCE(CASE WHEN isnan(s459_11) OR isinf(s459_11) THEN NULL ELSE s459_11 END, 0) + COALESCE(CASE WHEN isnan(s459_12) OR isinf(s459_12) THEN NULL ELSE s459_12 END, 0) + COALESCE(CASE WHEN isnan(s459_13) OR isinf(s459_13) THEN NULL ELSE s459_13 END, 0) + COALESCE(CASE WHEN isnan(s459_14) OR isinf(s459_14) THEN NULL ELSE s459_14 END, 0) + COALESCE(CASE WHEN isnan(s459_15) OR isinf(s459_15) THEN NULL ELSE s459_15 END, 0) + COALESCE(CASE WHEN isnan(s459_16) OR isinf(s459_16) THEN NULL ELSE s459_16 END, 0) + COALESCE(CASE WHEN isnan(s459_17) OR isinf(s459_17) THEN NULL ELSE s459_17 END, 0) + COALESCE(CASE WHEN isnan(s459_18) OR isinf(s459_18) THEN NULL ELSE s459_18 END, 0) + COALESCE(CASE WHEN isnan(s459_19) OR isinf(s459_19) THEN NULL ELSE s459_19 END, 0)) END], [(COALESCE(CASE WHEN isnan(s397_0) OR isinf(s397_0) THEN NULL ELSE s397_0 END, 0) + COALESCE(CASE WHEN isnan(s397_1) OR isinf(s397_1) THEN NULL ELSE s397_1 END, 0) + COALESCE(CASE WHEN isnan(s397_2) OR isinf(s397_2) THEN NULL ELSE s397_2 END, 0) + COALESCE(CASE WHEN isnan(s397_3) OR isinf(s397_3) THEN NULL ELSE s397_3 END, 0) + COALESCE(CASE WHEN isnan(s397_4) OR isinf(s397_4) THEN NULL ELSE s397_4 END, 0) + COALESCE(CASE WHEN isnan(s397_5) OR isinf(s397_5) THEN NULL ELSE s397_5 END, 0) + COALESCE(CASE WHEN isnan(s397_6) OR isinf(s397_6) THEN NULL ELSE s397_6 END, 0) + COALESCE(CASE WHEN isnan(s397_7) OR isinf(s397_7) THEN NULL ELSE s397_7 END, 0) + COALESCE(CASE WHEN isnan(s397_8) OR isinf(s397_8) THEN NULL ELSE s397_8 END, 0) + COALESCE(CASE WHEN isnan(s397_9) OR isinf(s397_9) THEN NULL ELSE s397_9 END, 0) + COALESCE(CASE WHEN isnan(s397_10) OR isinf(s397_10) THEN NULL ELSE s397_10 END, 0) + COALESCE(CASE WHEN isnan(s397_11) OR isinf(s397_11) THEN NULL ELSE s397_11 END, 0) + COALESCE(CASE WHEN isnan(s397_12) OR isinf(s397_12) THEN NULL ELSE s397_12 END, 0) + COALESCE(CASE WHEN isnan(s397_13) OR isinf(s397_13) THEN NULL ELSE s397_13 END, 0) + COALESCE(CASE WHEN isnan(s397_14) OR isinf(s397_14) THEN NULL ELSE s397_14 END, 0) + COALESCE(CASE WHEN isnan(s397_15) OR isinf(s397_15) THEN NULL ELSE s397_15 END, 0) + COALESCE(CASE WHEN isnan(s397_16) OR isinf(s397_16) THEN NULL ELSE s397_16 END, 0) + COALESCE(CASE WHEN isnan(s397_17) OR isinf(s397_17) THEN NULL ELSE s397_17 END, 0) + COALESCE(CASE WHEN isnan(s397_18) OR isinf(s397_18) THEN NULL ELSE s397_18 END, 0) + COALESCE(CASE WHEN isnan(s397_19) OR isinf(s397_19) THEN NULL ELSE s397_19 END, 0) + COALESCE(CASE WHEN isnan(s397_20) OR isinf(s397_20) THEN NULL ELSE s397_20 END, 0) + COALESCE(CASE WHEN isnan(s397_21) OR isinf(s397_21) THEN NULL ELSE s397_21 END, 0) + COALESCE(CASE WHEN isnan(s397_22) OR isinf(s397_22) THEN NULL ELSE s397_22 END, 0) + COALESCE(CASE WHEN isnan(s397_23) OR isinf(s397_23) THEN NULL ELSE s397_23 END, 0) + COALESCE(CASE WHEN isnan(s397_24) OR isinf(s397_24) THEN NULL ELSE s397_24 END, 0) + COALESCE(CASE WHEN isnan(s397_25) OR isinf(s397_25) THEN NULL ELSE s397_25 END, 0) + COALESCE(CASE WHEN isnan(s397_26) OR isinf(s397_26) THEN NULL ELSE s397_26 END, 0) + COALESCE(CASE WHEN isnan(s397_27) OR isinf(s397_27) THEN NULL ELSE s397_27 END, 0) + COALESCE(CASE WHEN isnan(s397_28) OR isinf(s397_28) THEN NULL ELSE s397_28 END, 0) + COALESCE(CASE WHEN isnan(s397_29) OR isinf(s397_29) THEN NULL ELSE s397_29 END, 0) + COALESCE(CASE WHEN isnan(s397_30) OR isinf(s397_30) THEN NULL ELSE s397_30 END, 0) + COALESCE(CASE WHEN isnan(s397_31) OR isinf(s397_31) THEN NULL ELSE s397_31 END, 0) + COALESCE(CASE WHEN isnan(s397_32) OR isinf(s397_32) THEN NULL ELSE s397_32 END, 0) + COALESCE(CASE WHEN isnan(s397_33) OR isinf(s397_33) THEN NULL ELSE s397_33 END, 0) + COALESCE(CASE WHEN isnan(s397_34) OR isinf(s397_34) THEN NULL ELSE s397_34 END, 0) + COALESCE(CASE WHEN isnan(s397_35) OR isinf(s397_35) THEN NULL ELSE s397_35 END, 0)), CASE WHEN (COALESCE(CASE WHEN isnan(s397_0) OR isinf(s397_0) THEN NULL ELSE s397_0 END, 0) + COALESCE(CASE WHEN isnan(s397_1) OR isinf(s397_1) THEN NULL ELSE s397_1 END, 0) + COALESCE(CASE WHEN isnan(s397_2) OR isinf(s397_2) THEN NULL ELSE s397_2 END, 0) + COALESCE(CASE WHEN isnan(s397_3) OR isinf(s397_3) THEN NULL ELSE s397_3 END, 0) + COALESCE(CASE WHEN isnan(s397_4) OR isinf(s397_4) THEN NULL ELSE s397_4 END, 0) + COALESCE(CASE WHEN isnan(s397_5) OR isinf(s397_5) THEN NULL ELSE s397_5 END, 0) + COALESCE(CASE WHEN isnan(s397_6) OR isinf(s397_6) THEN NULL ELSE s397_6 END, 0) + COALESCE(CASE WHEN isnan(s397_7) OR isinf(s397_7) THEN NULL ELSE s397_7 END, 0) + COALESCE(CASE WHEN isnan(s397_8) OR isinf(s397_8) THEN NULL ELSE s397_8 END, 0) + COALESCE(CASE WHEN isnan(s397_9) OR isinf(s397_9) THEN NULL ELSE s397_9 END, 0) + COALESCE(CASE WHEN isnan(s397_10) OR isinf(s397_10) THEN NULL ELSE s397_10 END, 0) + COALESCE(CASE WHEN isnan(s397_11) OR isinf(s397_11) THEN NULL ELSE s397_11 END, 0) + COALESCE(CASE WHEN isnan(s397_12) OR isinf(s397_12) THEN NULL ELSE s397_12 END, 0) + COALESCE(CASE WHEN isnan(s397_13) OR isinf(s397_13) THEN NULL ELSE s397_13 END, 0) + COALESCE(CASE WHEN isnan(s397_14) OR isinf(s397_14) THEN NULL ELSE s397_14 END, 0) + COALESCE(CASE WHEN isnan(s397_15) OR isinf(s397_15) THEN NULL ELSE s397_15 END, 0) + COALESCE(CASE WHEN isnan(s397_16) OR isinf(s397_16) THEN NULL ELSE s397_16 END, 0) + COALESCE(CASE WHEN isnan(s397_17) OR isinf(s397_17) THEN NULL ELSE s397_17 END, 0) + COALESCE(CASE WHEN isnan(s397_18) OR isinf(s397_18) THEN NULL ELSE s397_18 END, 0) + COALESCE(CASE WHEN isnan(s397_19) OR isinf(s397_19) THEN NULL ELSE s397_19 END, 0) + COALESCE(CASE WHEN isnan(s397_20) OR isinf(s397_20) THEN NULL ELSE s397_20 END, 0) + COALESCE(CASE WHEN isnan(s397_21) OR isinf(s397_21) THEN NULL ELSE s397_21 END, 0) + COALESCE(CASE WHEN isnan(s397_22) OR isinf(s397_22) THEN NULL ELSE s397_22 END, 0) + COALESCE(CASE WHEN isnan(s397_23) OR isinf(s397_23) THEN NULL ELSE s397_23 END, 0) + COALESCE(CASE WHEN isnan(s397_24) OR isinf(s397_24) THEN NULL ELSE s397_24 END, 0) + COALESCE(CASE WHEN isnan(s397_25) OR isinf(s397_25) THEN NULL ELSE s397_25 END, 0) + COALESCE(CASE WHEN isnan(s397_26) OR isinf(s397_26) THEN NULL ELSE s397_26 END, 0) + COALESCE(CASE WHEN isnan(s397_27) OR isinf(s397_27) THEN NULL ELSE s397_27 END, 0) + COALESCE(CASE WHEN isnan(s397_28) OR isinf(s397_28) THEN NULL ELSE s397_28 END, 0) + COALESCE(CASE WHEN isnan(s397_29) OR isinf(s397_29) THEN NULL ELSE s397_29 END, 0) + COALESCE(CASE WHEN isnan(s397_30) OR isinf(s397_30) THEN NULL ELSE s397_30 END, 0) + COALESCE(CASE WHEN isnan(s397_31) OR isinf(s397_31) THEN NULL ELSE s397_31 END, 0) + COALESCE(CASE WHEN isnan(s397_32) OR isinf(s397_32) THEN NULL ELSE s397_32 END, 0) + COALESCE(CASE WHEN isnan(s397_33) OR isinf(s397_33) THEN NULL ELSE s397_33 END, 0) + COALESCE(CASE WHEN isnan(s397_34) OR isinf(s397_34) THEN NULL ELSE s397_34 END, 0) + COALESCE(CASE WHEN isnan(s397_35) OR isinf(s397_35) THEN NULL ELSE s397_35 END, 0)) <> 0 THEN (0 * COALESCE(CASE WHEN isnan(s397_0) OR isinf(s397_0) THEN NULL ELSE s397_0 END, 0) + 1 * COALESCE(CASE WHEN isnan(s397_1) OR isinf(s397_1) THEN NULL ELSE s397_1 END, 0) + 2 * COALESCE(CASE WHEN isnan(s397_2) OR isinf(s397_2) THEN NULL ELSE s397_2 END, 0) + 3 * COALESCE(CASE WHEN isnan(s397_3) OR isinf(s397_3) THEN NULL ELSE s397_3 END, 0) + 4 * COALESCE(CASE WHEN isnan(s397_4) OR isinf(s397_4) THEN NULL ELSE s397_4 END, 0) + 5 * COALESCE(CASE WHEN isnan(s397_5) OR isinf(s397_5) THEN NULL ELSE s397_5 END, 0) + 6 * COALESCE(CASE WHEN isnan(s397_6) OR isinf(s397_6) THEN NULL ELSE s397_6 END, 0) + 7 * COALESCE(CASE WHEN isnan(s397_7) OR isinf(s397_7) THEN NULL ELSE s397_7 END, 0) + 8 * COALESCE(CASE WHEN isnan(s397_8) OR isinf(s397_8) THEN NULL ELSE s397_8 END, 0) + 9 * COALESCE(CASE WHEN isnan(s397_9) OR isinf(s397_9) THEN NULL ELSE s397_9 END, 0) + 10 * COALESCE(CASE WHEN isnan(s397_10) OR isinf(s397_10) THEN NULL ELSE s397_10 END, 0) + 11 * COALESCE(CASE WHEN isnan(s397_11) OR isinf(s397_11) THEN NULL ELSE s397_11 END, 0) + 12 * COALESCE(CASE WHEN isnan(s397_12) OR isinf(s397_12) THEN NULL ELSE s397_12 END, 0) + 13 * COALESCE(CASE WHEN isnan(s397_13) OR isinf(s397_13) THEN NULL ELSE s397_13 END, 0) + 14 * COALESCE(CASE WHEN isnan(s397_14) OR isinf(s397_14) THEN NULL ELSE s397_14 END, 0) + 15 * COALESCE(CASE WHEN isnan(s397_15) OR isinf(s397_15) THEN NULL ELSE s397_15 END, 0) + 16 * COALESCE(CASE WHEN isnan(s397_16) OR isinf(s397_16) THEN NULL ELSE s397_16 END, 0) + 17 * COALESCE(CASE WHEN isnan(s397_17) OR isinf(s397_17) THEN NULL ELSE s397_17 END, 0) + 18 * COALESCE(CASE WHEN isnan(s397_18) OR isinf(s397_18) THEN NULL ELSE s397_18 END, 0) + 19 * COALESCE(CASE WHEN isnan(s397_19) OR isinf(s397_19) THEN NULL ELSE s397_19 END, 0) + 20 * COALESCE(CASE WHEN isnan(s397_20) OR isinf(s397_20) THEN NULL ELSE s397_20 END, 0) + 21 * COALESCE(CASE WHEN isnan(s397_21) OR isinf(s397_21) THEN NULL ELSE s397_21 END, 0) + 22 * COALESCE(CASE WHEN isnan(s397_22) OR isinf(s397_22) THEN NULL ELSE s397_22 END, 0) + 23 * COALESCE(CASE WHEN isnan(s397_23) OR isinf(s397_23) THEN NULL ELSE s397_23 END, 0) + 24 * COALESCE(CASE WHEN isnan(s397_24) OR isinf(s397_24) THEN NULL ELSE s397_24 END, 0) + 25 * COALESCE(CASE WHEN isnan(s397_25) OR isinf(s397_25) THEN NULL ELSE s397_25 END, 0) + 26 * COALESCE(CASE WHEN isnan(s397_26) OR isinf(s397_26) THEN NULL ELSE s397_26 END, 0) + 27 * COALESCE(CASE WHEN isnan(s397_27) OR isinf(s397_27) THEN NULL ELSE s397_27 END, 0) + 28 * COALESCE(CASE WHEN isnan(s397_28) OR isinf(s397_28) THEN NULL ELSE s397_28 END, 0) + 29 * COALESCE(CASE WHEN isnan(s397_29) OR isinf(s397_29) THEN NULL ELSE s397_29 END, 0) + 30 * COALESCE(CASE WHEN isnan(s397_30) OR isinf(s397_30) THEN NULL ELSE s397_30 END, 0) + 31 * COALESCE(CASE WHEN isnan(s397_31) OR isinf(s397_31) THEN NULL ELSE s397_31 END, 0) + 32 * COALESCE(CASE WHEN isnan(s397_32) OR isinf(s397_32) THEN NULL ELSE s397_32 END, 0) + 33 * COALESCE(CASE WHEN isnan(s397_33) OR isinf(s397_33) THEN NULL ELSE s397_33 END, 0) + 34 * COALESCE(CASE WHEN isnan(s397_34) OR isinf(s397_34) THEN NULL ELSE s397_34 END, 0) + 35 * COALESCE(CASE WHEN isnan(s397_35) OR isinf(s397_35) THEN NULL ELSE s397_35 END, 0)) / (COALESCE(CASE WHEN isnan(s397_0) OR isinf(s397_0) THEN NULL ELSE s397_0 END, 0) + COALESCE(CASE WHEN isnan(s397_1) OR isinf(s397_1) THEN NULL ELSE s397_1 END, 0) + COALESCE(CASE WHEN isnan(s397_2) OR isinf(s397_2) THEN NULL ELSE s397_2 END, 0) + COALESCE(CASE WHEN isnan(s397_3) OR isinf(s397_3) THEN NULL ELSE s397_3 END, 0) + COALESCE(CASE WHEN isnan(s397_4) OR isinf(s397_4) THEN NULL ELSE s397_4 END, 0) + COALESCE(CASE WHEN isnan(s397_5) OR isinf(s397_5) THEN NULL ELSE s397_5 END, 0) + COALESCE(CASE WHEN isnan(s397_6) OR isinf(s397_6) THEN NULL ELSE s397_6 END, 0) + COALESCE(CASE WHEN isnan(s397_7) OR isinf(s397_7) THEN NULL ELSE s397_7 END, 0) + COALESCE(CASE WHEN isnan(s397_8) OR isinf(s397_8) THEN NULL ELSE s397_8 END, 0) + COALESCE(CASE WHEN isnan(s397_9) OR isinf(s397_9) THEN NULL ELSE s397_9 END, 0) + COALESCE(CASE WHEN isnan(s397_10) OR isinf(s397_10) THEN NULL ELSE s397_10 END, 0) + COALESCE(CASE WHEN isnan(s397_11) OR isinf(s397_11) THEN NULL ELSE s397_11 END, 0) + COALESCE(CASE WHEN isnan(s397_12) OR isinf(s397_12) THEN NULL ELSE s397_12 END, 0) + COALESCE(CASE WHEN isnan(s397_13) OR isinf(s397_13) THEN NULL ELSE s397_13 END, 0) + COALESCE(CASE WHEN isnan(s397_14) OR isinf(s397_14) THEN NULL ELSE s397_14 END, 0) + COALESCE(CASE WHEN isnan(s397_15) OR isinf(s397_15) THEN NULL ELSE s397_15 END, 0) + COALESCE(CASE WHEN isnan(s397_16) OR isinf(s397_16) THEN NULL ELSE s397_16 END, 0) + COALESCE(CASE WHEN isnan(s397_17) OR isinf(s397_17) THEN NULL ELSE s397_17 END, 0) + COALESCE(CASE WHEN isnan(s397_18) OR isinf(s397_18) THEN NULL ELSE s397_18 END, 0) + COALESCE(CASE WHEN isnan(s397_19) OR isinf(s397_19) THEN NULL ELSE s397_19 END, 0) + COALESCE(CASE WHEN isnan(s397_20) OR isinf(s397_20) THEN NULL ELSE s397_20 END, 0) + COALESCE(CASE WHEN isnan(s397_21) OR isinf(s397_21) THEN NULL ELSE s397_21 END, 0) + COALESCE(CASE WHEN isnan(s397_22) OR isinf(s397_22) THEN NULL ELSE s397_22 END, 0) + COALESCE(CASE WHEN isnan(s397_23) OR isinf(s397_23) THEN NULL ELSE s397_23 END, 0) + COALESCE(CASE WHEN isnan(s397_24) OR isinf(s397_24) THEN NULL ELSE s397_24 END, 0) + COALESCE(CASE WHEN isnan(s397_25) OR isinf(s397_25) THEN NULL ELSE s397_25 END, 0) + COALESCE(CASE WHEN isnan(s397_26) OR isinf(s397_26) THEN NULL ELSE s397_26 END, 0) + COALESCE(CASE WHEN isnan(s397_27) OR isinf(s397_27) THEN NULL ELSE s397_27 END, 0) + COALESCE(CASE WHEN isnan(s397_28) OR isinf(s397_28) THEN NULL ELSE s397_28 END, 0) + COALESCE(CASE WHEN isnan(s397_29) OR isinf(s397_29) THEN NULL ELSE s397_29 END, 0) + COALESCE(CASE WHEN isnan(s397_30) OR isinf(s397_30) THEN NULL ELSE s397_30 END, 0) + COALESCE(CASE WHEN isnan(s397_31) OR isinf(s397_31) THEN NULL ELSE s397_31 END, 0) + COALESCE(CASE WHEN isnan(s397_32) OR isinf(s397_32) THEN NULL ELSE s397_32 END, 0) + COALESCE(CASE WHEN isnan(s397_33) OR isinf(s397_33) THEN NULL ELSE s397_33 END, 0) + COALESCE(CASE WHEN isnan(s397_34) OR isinf(s397_34) THEN NULL ELSE s397_34 END, 0) + COALESCE(CASE WHEN isnan(s397_35) OR isinf(s397_35) THEN NULL ELSE s397_35 END, 0)) END]]) AS tc) u
), l AS (
  SELECT vehicle_id, family, 'total' AS measure, total AS v FROM m
  UNION ALL SELECT vehicle_id, family, 'centroid', centroid FROM m
)
SELECT vehicle_id, family, measure, AVG(v) AS mean, STDDEV_SAMP(v) AS std, MIN(v) AS min, MAX(v) AS max FROM l GROUP BY 1, 2, 3
