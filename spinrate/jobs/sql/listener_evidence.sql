SELECT s.group_id, s.station_id, s.track_id, s.user_id,
       CAST(CAST(t.current_month_plays AS DECIMAL(20,0)) * 0.1 + CAST(s.current_day_plays AS DECIMAL(20,0)) * 0.8 + CAST(s.current_week_likes AS DECIMAL(20,0)) * 1 + CAST(s.current_month_plays AS DECIMAL(20,0)) * 0.5 + CAST(s.total_likes AS DECIMAL(20,0)) * 1 + 0.001 AS DOUBLE) AS pos,
       CAST(CAST(t.current_month_skips AS DECIMAL(20,0)) * 0.2 + CAST(s.current_day_skips AS DECIMAL(20,0)) * 1 + CAST(s.current_week_dislikes AS DECIMAL(20,0)) * 1 + CAST(s.current_month_skips AS DECIMAL(20,0)) * 1 + CAST(s.total_dislikes AS DECIMAL(20,0)) * 1 + 0.001 AS DOUBLE) AS neg
FROM listener_state s JOIN track_listener_totals t ON s.group_id = t.group_id AND s.track_id = t.track_id AND s.user_id = t.user_id
