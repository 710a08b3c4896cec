SELECT s.group_id,
       s.station_id,
       s.track_id,
       s.state_date,
       s.current_day_plays,
       s.current_day_skips,
       s.current_day_likes,
       s.current_day_dislikes,
       s.current_day_shares,
       s.current_week_plays,
       s.current_week_skips,
       s.current_week_likes,
       s.current_week_dislikes,
       s.current_week_shares,
       s.current_month_plays,
       s.current_month_skips,
       s.current_month_likes,
       s.current_month_dislikes,
       s.current_month_shares,
       s.current_day_users,
       s.current_day_skipusers,
       s.current_day_likeusers,
       s.current_day_dislikeusers,
       s.current_day_shareusers,
       s.current_week_users,
       s.current_week_skipusers,
       s.current_week_likeusers,
       s.current_week_dislikeusers,
       s.current_week_shareusers,
       s.current_month_users,
       s.current_month_skipusers,
       s.current_month_likeusers,
       s.current_month_dislikeusers,
       s.current_month_shareusers,
       s.total_likes,
       s.total_dislikes,
       CASE WHEN t.group_id IS NOT NULL THEN CASE WHEN CAST(CAST(t.current_month_users AS DECIMAL(20,0)) * 1 + CAST(s.current_day_users AS DECIMAL(20,0)) * 1 + CAST(s.current_week_likeusers AS DECIMAL(20,0)) * 1 + CAST(s.current_month_users AS DECIMAL(20,0)) * 1 + CAST(s.total_likes AS DECIMAL(20,0)) * 1 + 0.5 AS DOUBLE) IS NULL OR CAST(CAST(t.current_month_skipusers AS DECIMAL(20,0)) * 1 + CAST(s.current_day_skipusers AS DECIMAL(20,0)) * 1 + CAST(s.current_week_dislikeusers AS DECIMAL(20,0)) * 1 + CAST(s.current_month_skipusers AS DECIMAL(20,0)) * 1 + CAST(s.total_dislikes AS DECIMAL(20,0)) * 1 + 0.5 AS DOUBLE) IS NULL OR CAST(CAST(t.current_month_users AS DECIMAL(20,0)) * 1 + CAST(s.current_day_users AS DECIMAL(20,0)) * 1 + CAST(s.current_week_likeusers AS DECIMAL(20,0)) * 1 + CAST(s.current_month_users AS DECIMAL(20,0)) * 1 + CAST(s.total_likes AS DECIMAL(20,0)) * 1 + 0.5 AS DOUBLE) < 0 OR CAST(CAST(t.current_month_skipusers AS DECIMAL(20,0)) * 1 + CAST(s.current_day_skipusers AS DECIMAL(20,0)) * 1 + CAST(s.current_week_dislikeusers AS DECIMAL(20,0)) * 1 + CAST(s.current_month_skipusers AS DECIMAL(20,0)) * 1 + CAST(s.total_dislikes AS DECIMAL(20,0)) * 1 + 0.5 AS DOUBLE) < 0 THEN NULL WHEN (CAST(CAST(t.current_month_users AS DECIMAL(20,0)) * 1 + CAST(s.current_day_users AS DECIMAL(20,0)) * 1 + CAST(s.current_week_likeusers AS DECIMAL(20,0)) * 1 + CAST(s.current_month_users AS DECIMAL(20,0)) * 1 + CAST(s.total_likes AS DECIMAL(20,0)) * 1 + 0.5 AS DOUBLE) + CAST(CAST(t.current_month_skipusers AS DECIMAL(20,0)) * 1 + CAST(s.current_day_skipusers AS DECIMAL(20,0)) * 1 + CAST(s.current_week_dislikeusers AS DECIMAL(20,0)) * 1 + CAST(s.current_month_skipusers AS DECIMAL(20,0)) * 1 + CAST(s.total_dislikes AS DECIMAL(20,0)) * 1 + 0.5 AS DOUBLE)) = 0 THEN CAST(0.0 AS DOUBLE) ELSE (2.0 * CAST(CAST(t.current_month_users AS DECIMAL(20,0)) * 1 + CAST(s.current_day_users AS DECIMAL(20,0)) * 1 + CAST(s.current_week_likeusers AS DECIMAL(20,0)) * 1 + CAST(s.current_month_users AS DECIMAL(20,0)) * 1 + CAST(s.total_likes AS DECIMAL(20,0)) * 1 + 0.5 AS DOUBLE) * CAST(CAST(t.current_month_users AS DECIMAL(20,0)) * 1 + CAST(s.current_day_users AS DECIMAL(20,0)) * 1 + CAST(s.current_week_likeusers AS DECIMAL(20,0)) * 1 + CAST(s.current_month_users AS DECIMAL(20,0)) * 1 + CAST(s.total_likes AS DECIMAL(20,0)) * 1 + 0.5 AS DOUBLE) / (CAST(CAST(t.current_month_users AS DECIMAL(20,0)) * 1 + CAST(s.current_day_users AS DECIMAL(20,0)) * 1 + CAST(s.current_week_likeusers AS DECIMAL(20,0)) * 1 + CAST(s.current_month_users AS DECIMAL(20,0)) * 1 + CAST(s.total_likes AS DECIMAL(20,0)) * 1 + 0.5 AS DOUBLE) + CAST(CAST(t.current_month_skipusers AS DECIMAL(20,0)) * 1 + CAST(s.current_day_skipusers AS DECIMAL(20,0)) * 1 + CAST(s.current_week_dislikeusers AS DECIMAL(20,0)) * 1 + CAST(s.current_month_skipusers AS DECIMAL(20,0)) * 1 + CAST(s.total_dislikes AS DECIMAL(20,0)) * 1 + 0.5 AS DOUBLE))) / (2.0 * CAST(CAST(t.current_month_users AS DECIMAL(20,0)) * 1 + CAST(s.current_day_users AS DECIMAL(20,0)) * 1 + CAST(s.current_week_likeusers AS DECIMAL(20,0)) * 1 + CAST(s.current_month_users AS DECIMAL(20,0)) * 1 + CAST(s.total_likes AS DECIMAL(20,0)) * 1 + 0.5 AS DOUBLE) + CAST(2.576 AS DOUBLE) * CAST(2.576 AS DOUBLE) + CAST(2.576 AS DOUBLE) * sqrt(CAST(2.576 AS DOUBLE) * CAST(2.576 AS DOUBLE) + 4.0 * CAST(CAST(t.current_month_users AS DECIMAL(20,0)) * 1 + CAST(s.current_day_users AS DECIMAL(20,0)) * 1 + CAST(s.current_week_likeusers AS DECIMAL(20,0)) * 1 + CAST(s.current_month_users AS DECIMAL(20,0)) * 1 + CAST(s.total_likes AS DECIMAL(20,0)) * 1 + 0.5 AS DOUBLE) * CAST(CAST(t.current_month_skipusers AS DECIMAL(20,0)) * 1 + CAST(s.current_day_skipusers AS DECIMAL(20,0)) * 1 + CAST(s.current_week_dislikeusers AS DECIMAL(20,0)) * 1 + CAST(s.current_month_skipusers AS DECIMAL(20,0)) * 1 + CAST(s.total_dislikes AS DECIMAL(20,0)) * 1 + 0.5 AS DOUBLE) / (CAST(CAST(t.current_month_users AS DECIMAL(20,0)) * 1 + CAST(s.current_day_users AS DECIMAL(20,0)) * 1 + CAST(s.current_week_likeusers AS DECIMAL(20,0)) * 1 + CAST(s.current_month_users AS DECIMAL(20,0)) * 1 + CAST(s.total_likes AS DECIMAL(20,0)) * 1 + 0.5 AS DOUBLE) + CAST(CAST(t.current_month_skipusers AS DECIMAL(20,0)) * 1 + CAST(s.current_day_skipusers AS DECIMAL(20,0)) * 1 + CAST(s.current_week_dislikeusers AS DECIMAL(20,0)) * 1 + CAST(s.current_month_skipusers AS DECIMAL(20,0)) * 1 + CAST(s.total_dislikes AS DECIMAL(20,0)) * 1 + 0.5 AS DOUBLE)))) END ELSE s.wilson_score END AS wilson_score
FROM station_track_state s LEFT JOIN track_totals t ON s.group_id = t.group_id AND s.track_id = t.track_id
