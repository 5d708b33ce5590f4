-- per input table: rows, columns and rows with no NULL or NaN
SELECT 'readouts' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows, 108 AS columns,
       CAST(COUNT(*) FILTER (WHERE vehicle_id IS NOT NULL AND split IS NOT NULL AND time_step IS NOT NULL AND NOT isnan(time_step) AND s171_0 IS NOT NULL AND NOT isnan(s171_0) AND s666_0 IS NOT NULL AND NOT isnan(s666_0) AND s427_0 IS NOT NULL AND NOT isnan(s427_0) AND s837_0 IS NOT NULL AND NOT isnan(s837_0) AND s309_0 IS NOT NULL AND NOT isnan(s309_0) AND s835_0 IS NOT NULL AND NOT isnan(s835_0) AND s370_0 IS NOT NULL AND NOT isnan(s370_0) AND s100_0 IS NOT NULL AND NOT isnan(s100_0) AND s167_0 IS NOT NULL AND NOT isnan(s167_0) AND s167_1 IS NOT NULL AND NOT isnan(s167_1) AND s167_2 IS NOT NULL AND NOT isnan(s167_2) AND s167_3 IS NOT NULL AND NOT isnan(s167_3) AND s167_4 IS NOT NULL AND NOT isnan(s167_4) AND s167_5 IS NOT NULL AND NOT isnan(s167_5) AND s167_6 IS NOT NULL AND NOT isnan(s167_6) AND s167_7 IS NOT NULL AND NOT isnan(s167_7) AND s167_8 IS NOT NULL AND NOT isnan(s167_8) AND s167_9 IS NOT NULL AND NOT isnan(s167_9) AND s272_0 IS NOT NULL AND NOT isnan(s272_0) AND s272_1 IS NOT NULL AND NOT isnan(s272_1) AND s272_2 IS NOT NULL AND NOT isnan(s272_2) AND s272_3 IS NOT NULL AND NOT isnan(s272_3) AND s272_4 IS NOT NULL AND NOT isnan(s272_4) AND s272_5 IS NOT NULL AND NOT isnan(s272_5) AND s272_6 IS NOT NULL AND NOT isnan(s272_6) AND s272_7 IS NOT NULL AND NOT isnan(s272_7) AND s272_8 IS NOT NULL AND NOT isnan(s272_8) AND s272_9 IS NOT NULL AND NOT isnan(s272_9) AND s291_0 IS NOT NULL AND NOT isnan(s291_0) AND s291_1 IS NOT NULL AND NOT isnan(s291_1) AND s291_2 IS NOT NULL AND NOT isnan(s291_2) AND s291_3 IS NOT NULL AND NOT isnan(s291_3) AND s291_4 IS NOT NULL AND NOT isnan(s291_4) AND s291_5 IS NOT NULL AND NOT isnan(s291_5) AND s291_6 IS NOT NULL AND NOT isnan(s291_6) AND s291_7 IS NOT NULL AND NOT isnan(s291_7) AND s291_8 IS NOT NULL AND NOT isnan(s291_8) AND s291_9 IS NOT NULL AND NOT isnan(s291_9) AND s291_10 IS NOT NULL AND NOT isnan(s291_10) AND s158_0 IS NOT NULL AND NOT isnan(s158_0) AND s158_1 IS NOT NULL AND NOT isnan(s158_1) AND s158_2 IS NOT NULL AND NOT isnan(s158_2) AND s158_3 IS NOT NULL AND NOT isnan(s158_3) AND s158_4 IS NOT NULL AND NOT isnan(s158_4) AND s158_5 IS NOT NULL AND NOT isnan(s158_5) AND s158_6 IS NOT NULL AND NOT isnan(s158_6) AND s158_7 IS NOT NULL AND NOT isnan(s158_7) AND s158_8 IS NOT NULL AND NOT isnan(s158_8) AND s158_9 IS NOT NULL AND NOT isnan(s158_9) AND s459_0 IS NOT NULL AND NOT isnan(s459_0) AND s459_1 IS NOT NULL AND NOT isnan(s459_1) AND s459_2 IS NOT NULL AND NOT isnan(s459_2) AND s459_3 IS NOT NULL AND NOT isnan(s459_3) AND s459_4 IS NOT NULL AND NOT isnan(s459_4) AND s459_5 IS NOT NULL AND NOT isnan(s459_5) AND s459_6 IS NOT NULL AND NOT isnan(s459_6) AND s459_7 IS NOT NULL AND NOT isnan(s459_7) AND s459_8 IS NOT NULL AND NOT isnan(s459_8) AND s459_9 IS NOT NULL AND NOT isnan(s459_9) AND s459_10 IS NOT NULL AND NOT isnan(s459_10) AND s459_11 IS NOT NULL AND NOT isnan(s459_11) AND s459_12 IS NOT NULL AND NOT isnan(s459_12) AND s459_13 IS NOT NULL AND NOT isnan(s459_13) AND s459_14 IS NOT NULL AND NOT isnan(s459_14) AND s459_15 IS NOT NULL AND NOT isnan(s459_15) AND s459_16 IS NOT NULL AND NOT isnan(s459_16) AND s459_17 IS NOT NULL AND NOT isnan(s459_17) AND s459_18 IS NOT NULL AND NOT isnan(s459_18) AND s459_19 IS NOT NULL AND NOT isnan(s459_19) AND s397_0 IS NOT NULL AND NOT isnan(s397_0) AND s397_1 IS NOT NULL AND NOT isnan(s397_1) AND s397_2 IS NOT NULL AND NOT isnan(s397_2) AND s397_3 IS NOT NULL AND NOT isnan(s397_3) AND s397_4 IS NOT NULL AND NOT isnan(s397_4) AND s397_5 IS NOT NULL AND NOT isnan(s397_5) AND s397_6 IS NOT NULL AND NOT isnan(s397_6) AND s397_7 IS NOT NULL AND NOT isnan(s397_7) AND s397_8 IS NOT NULL AND NOT isnan(s397_8) AND s397_9 IS NOT NULL AND NOT isnan(s397_9) AND s397_10 IS NOT NULL AND NOT isnan(s397_10) AND s397_11 IS NOT NULL AND NOT isnan(s397_11) AND s397_12 IS NOT NULL AND NOT isnan(s397_12) AND s397_13 IS NOT NULL AND NOT isnan(s397_13) AND s397_14 IS NOT NULL AND NOT isnan(s397_14) AND s397_15 IS NOT NULL AND NOT isnan(s397_15) AND s397_16 IS NOT NULL AND NOT isnan(s397_16) AND s397_17 IS NOT NULL AND NOT isnan(s397_17) AND s397_18 IS NOT NULL AND NOT isnan(s397_18) AND s397_19 IS NOT NULL AND NOT isnan(s397_19) AND s397_20 IS NOT NULL AND NOT isnan(s397_20) AND s397_21 IS NOT NULL AND NOT isnan(s397_21) AND s397_22 IS NOT NULL AND NOT isnan(s397_22) AND s397_23 IS NOT NULL AND NOT isnan(s397_23) AND s397_24 IS NOT NULL AND NOT isnan(s397_24) AND s397_25 IS NOT NULL AND NOT isnan(s397_25) AND s397_26 IS NOT NULL AND NOT isnan(s397_26) AND s397_27 IS NOT NULL AND NOT isnan(s397_27) AND s397_28 IS NOT NULL AND NOT isnan(s397_28) AND s397_29 IS NOT NULL AND NOT isnan(s397_29) AND s397_30 IS NOT NULL AND NOT isnan(s397_30) AND s397_31 IS NOT NULL AND NOT isnan(s397_31) AND s397_32 IS NOT NULL AND NOT isnan(s397_32) AND s397_33 IS NOT NULL AND NOT isnan(s397_33) AND s397_34 IS NOT NULL AND NOT isnan(s397_34) AND s397_35 IS NOT NULL AND NOT isnan(s397_35)) AS BIGINT) AS complete_rows FROM readouts
UNION ALL
SELECT 'tte', COUNT(*), 3, COUNT(*) FILTER (WHERE vehicle_id IS NOT NULL AND in_study_repair IS NOT NULL
       AND length_of_study_time_step IS NOT NULL AND NOT isnan(length_of_study_time_step)) FROM tte
UNION ALL
SELECT 'eval_labels', COUNT(*), 3,
       COUNT(*) FILTER (WHERE vehicle_id IS NOT NULL AND split IS NOT NULL AND class_label IS NOT NULL) FROM eval_labels
UNION ALL
SELECT 'specs', COUNT(*), 10,
       COUNT(*) FILTER (WHERE vehicle_id IS NOT NULL AND split IS NOT NULL AND Spec_0 IS NOT NULL AND Spec_1 IS NOT NULL
            AND Spec_2 IS NOT NULL AND Spec_3 IS NOT NULL AND Spec_4 IS NOT NULL AND Spec_5 IS NOT NULL
            AND Spec_6 IS NOT NULL AND Spec_7 IS NOT NULL) FROM specs
