SELECT s.group_id, s.station_id, s.track_id,
       CAST(CAST(t.current_month_users AS DECIMAL(20,0)) * 0.1 + CAST(s.current_day_users AS DECIMAL(20,0)) * 0.8 + CAST(s.current_week_likeusers AS DECIMAL(20,0)) * 1 + CAST(s.current_month_users AS DECIMAL(20,0)) * 0.5 + CAST(s.total_likes AS DECIMAL(20,0)) * 1 + 0.001 AS DOUBLE) AS pos,
       CAST(CAST(t.current_month_skipusers AS DECIMAL(20,0)) * 0.2 + CAST(s.current_day_skipusers AS DECIMAL(20,0)) * 1 + CAST(s.current_week_dislikeusers AS DECIMAL(20,0)) * 1 + CAST(s.current_month_skipusers AS DECIMAL(20,0)) * 1 + CAST(s.total_dislikes AS DECIMAL(20,0)) * 1 + 0.001 AS DOUBLE) AS neg
FROM station_track_state s JOIN track_totals t ON s.group_id = t.group_id AND s.track_id = t.track_id
