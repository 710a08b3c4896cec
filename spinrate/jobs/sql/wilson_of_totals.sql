SELECT group_id, station_id, track_id, user_id,
       CASE WHEN CAST(total_likes AS DOUBLE) IS NULL OR CAST(total_dislikes AS DOUBLE) IS NULL OR CAST(total_likes AS DOUBLE) < 0 OR CAST(total_dislikes AS DOUBLE) < 0 THEN NULL WHEN (CAST(total_likes AS DOUBLE) + CAST(total_dislikes AS DOUBLE)) = 0 THEN CAST(0.0 AS DOUBLE) ELSE (2.0 * CAST(total_likes AS DOUBLE) * CAST(total_likes AS DOUBLE) / (CAST(total_likes AS DOUBLE) + CAST(total_dislikes AS DOUBLE))) / (2.0 * CAST(total_likes AS DOUBLE) + CAST(1.96 AS DOUBLE) * CAST(1.96 AS DOUBLE) + CAST(1.96 AS DOUBLE) * sqrt(CAST(1.96 AS DOUBLE) * CAST(1.96 AS DOUBLE) + 4.0 * CAST(total_likes AS DOUBLE) * CAST(total_dislikes AS DOUBLE) / (CAST(total_likes AS DOUBLE) + CAST(total_dislikes AS DOUBLE)))) END AS lifetime_score
FROM listener_state
