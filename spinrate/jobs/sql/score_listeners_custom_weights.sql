SELECT s.group_id,
       s.station_id,
       s.track_id,
       s.user_id,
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
       s.total_likes,
       s.total_dislikes,
       CASE WHEN t.group_id IS NOT NULL THEN CASE WHEN CAST(CAST(t.current_month_plays AS DECIMAL(20,0)) * 1 + CAST(s.current_day_plays AS DECIMAL(20,0)) * 1 + CAST(s.current_week_likes AS DECIMAL(20,0)) * 1 + CAST(s.current_month_plays AS DECIMAL(20,0)) * 1 + CAST(s.total_likes AS DECIMAL(20,0)) * 1 + 0.5 AS DOUBLE) IS NULL OR CAST(CAST(t.current_month_skips AS DECIMAL(20,0)) * 1 + CAST(s.current_day_skips AS DECIMAL(20,0)) * 1 + CAST(s.current_week_dislikes AS DECIMAL(20,0)) * 1 + CAST(s.current_month_skips AS DECIMAL(20,0)) * 1 + CAST(s.total_dislikes AS DECIMAL(20,0)) * 1 + 0.5 AS DOUBLE) IS NULL OR CAST(CAST(t.current_month_plays AS DECIMAL(20,0)) * 1 + CAST(s.current_day_plays AS DECIMAL(20,0)) * 1 + CAST(s.current_week_likes AS DECIMAL(20,0)) * 1 + CAST(s.current_month_plays AS DECIMAL(20,0)) * 1 + CAST(s.total_likes AS DECIMAL(20,0)) * 1 + 0.5 AS DOUBLE) < 0 OR CAST(CAST(t.current_month_skips AS DECIMAL(20,0)) * 1 + CAST(s.current_day_skips AS DECIMAL(20,0)) * 1 + CAST(s.current_week_dislikes AS DECIMAL(20,0)) * 1 + CAST(s.current_month_skips AS DECIMAL(20,0)) * 1 + CAST(s.total_dislikes AS DECIMAL(20,0)) * 1 + 0.5 AS DOUBLE) < 0 THEN NULL WHEN (CAST(CAST(t.current_month_plays AS DECIMAL(20,0)) * 1 + CAST(s.current_day_plays AS DECIMAL(20,0)) * 1 + CAST(s.current_week_likes AS DECIMAL(20,0)) * 1 + CAST(s.current_month_plays AS DECIMAL(20,0)) * 1 + CAST(s.total_likes AS DECIMAL(20,0)) * 1 + 0.5 AS DOUBLE) + CAST(CAST(t.current_month_skips AS DECIMAL(20,0)) * 1 + CAST(s.current_day_skips AS DECIMAL(20,0)) * 1 + CAST(s.current_week_dislikes AS DECIMAL(20,0)) * 1 + CAST(s.current_month_skips AS DECIMAL(20,0)) * 1 + CAST(s.total_dislikes AS DECIMAL(20,0)) * 1 + 0.5 AS DOUBLE)) = 0 THEN CAST(0.0 AS DOUBLE) ELSE (2.0 * CAST(CAST(t.current_month_plays AS DECIMAL(20,0)) * 1 + CAST(s.current_day_plays AS DECIMAL(20,0)) * 1 + CAST(s.current_week_likes AS DECIMAL(20,0)) * 1 + CAST(s.current_month_plays AS DECIMAL(20,0)) * 1 + CAST(s.total_likes AS DECIMAL(20,0)) * 1 + 0.5 AS DOUBLE) * CAST(CAST(t.current_month_plays AS DECIMAL(20,0)) * 1 + CAST(s.current_day_plays AS DECIMAL(20,0)) * 1 + CAST(s.current_week_likes AS DECIMAL(20,0)) * 1 + CAST(s.current_month_plays AS DECIMAL(20,0)) * 1 + CAST(s.total_likes AS DECIMAL(20,0)) * 1 + 0.5 AS DOUBLE) / (CAST(CAST(t.current_month_plays AS DECIMAL(20,0)) * 1 + CAST(s.current_day_plays AS DECIMAL(20,0)) * 1 + CAST(s.current_week_likes AS DECIMAL(20,0)) * 1 + CAST(s.current_month_plays AS DECIMAL(20,0)) * 1 + CAST(s.total_likes AS DECIMAL(20,0)) * 1 + 0.5 AS DOUBLE) + CAST(CAST(t.current_month_skips AS DECIMAL(20,0)) * 1 + CAST(s.current_day_skips AS DECIMAL(20,0)) * 1 + CAST(s.current_week_dislikes AS DECIMAL(20,0)) * 1 + CAST(s.current_month_skips AS DECIMAL(20,0)) * 1 + CAST(s.total_dislikes AS DECIMAL(20,0)) * 1 + 0.5 AS DOUBLE))) / (2.0 * CAST(CAST(t.current_month_plays AS DECIMAL(20,0)) * 1 + CAST(s.current_day_plays AS DECIMAL(20,0)) * 1 + CAST(s.current_week_likes AS DECIMAL(20,0)) * 1 + CAST(s.current_month_plays AS DECIMAL(20,0)) * 1 + CAST(s.total_likes AS DECIMAL(20,0)) * 1 + 0.5 AS DOUBLE) + CAST(2.576 AS DOUBLE) * CAST(2.576 AS DOUBLE) + CAST(2.576 AS DOUBLE) * sqrt(CAST(2.576 AS DOUBLE) * CAST(2.576 AS DOUBLE) + 4.0 * CAST(CAST(t.current_month_plays AS DECIMAL(20,0)) * 1 + CAST(s.current_day_plays AS DECIMAL(20,0)) * 1 + CAST(s.current_week_likes AS DECIMAL(20,0)) * 1 + CAST(s.current_month_plays AS DECIMAL(20,0)) * 1 + CAST(s.total_likes AS DECIMAL(20,0)) * 1 + 0.5 AS DOUBLE) * CAST(CAST(t.current_month_skips AS DECIMAL(20,0)) * 1 + CAST(s.current_day_skips AS DECIMAL(20,0)) * 1 + CAST(s.current_week_dislikes AS DECIMAL(20,0)) * 1 + CAST(s.current_month_skips AS DECIMAL(20,0)) * 1 + CAST(s.total_dislikes AS DECIMAL(20,0)) * 1 + 0.5 AS DOUBLE) / (CAST(CAST(t.current_month_plays AS DECIMAL(20,0)) * 1 + CAST(s.current_day_plays AS DECIMAL(20,0)) * 1 + CAST(s.current_week_likes AS DECIMAL(20,0)) * 1 + CAST(s.current_month_plays AS DECIMAL(20,0)) * 1 + CAST(s.total_likes AS DECIMAL(20,0)) * 1 + 0.5 AS DOUBLE) + CAST(CAST(t.current_month_skips AS DECIMAL(20,0)) * 1 + CAST(s.current_day_skips AS DECIMAL(20,0)) * 1 + CAST(s.current_week_dislikes AS DECIMAL(20,0)) * 1 + CAST(s.current_month_skips AS DECIMAL(20,0)) * 1 + CAST(s.total_dislikes AS DECIMAL(20,0)) * 1 + 0.5 AS DOUBLE)))) END ELSE s.wilson_score END AS wilson_score
FROM listener_state s LEFT JOIN track_listener_totals t ON s.group_id = t.group_id AND s.track_id = t.track_id AND s.user_id = t.user_id
