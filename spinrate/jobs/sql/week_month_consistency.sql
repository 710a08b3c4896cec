WITH r AS (
  SELECT group_id, station_id, track_id, user_id, 'plays' AS metric, current_day_plays AS day_count, current_week_plays AS week_count, current_month_plays AS month_count FROM listener_state
  UNION ALL
  SELECT group_id, station_id, track_id, user_id, 'skips' AS metric, current_day_skips AS day_count, current_week_skips AS week_count, current_month_skips AS month_count FROM listener_state
  UNION ALL
  SELECT group_id, station_id, track_id, user_id, 'likes' AS metric, current_day_likes AS day_count, current_week_likes AS week_count, current_month_likes AS month_count FROM listener_state
  UNION ALL
  SELECT group_id, station_id, track_id, user_id, 'dislikes' AS metric, current_day_dislikes AS day_count, current_week_dislikes AS week_count, current_month_dislikes AS month_count FROM listener_state
  UNION ALL
  SELECT group_id, station_id, track_id, user_id, 'shares' AS metric, current_day_shares AS day_count, current_week_shares AS week_count, current_month_shares AS month_count FROM listener_state
)
SELECT * FROM r WHERE coalesce(day_count > week_count, false) OR coalesce(week_count > month_count, false)
