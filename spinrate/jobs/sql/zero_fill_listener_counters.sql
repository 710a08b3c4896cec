SELECT group_id,
       station_id,
       track_id,
       user_id,
       state_date,
       coalesce(current_day_plays, 0) AS current_day_plays,
       coalesce(current_day_skips, 0) AS current_day_skips,
       coalesce(current_day_likes, 0) AS current_day_likes,
       coalesce(current_day_dislikes, 0) AS current_day_dislikes,
       coalesce(current_day_shares, 0) AS current_day_shares,
       coalesce(current_week_plays, 0) AS current_week_plays,
       coalesce(current_week_skips, 0) AS current_week_skips,
       coalesce(current_week_likes, 0) AS current_week_likes,
       coalesce(current_week_dislikes, 0) AS current_week_dislikes,
       coalesce(current_week_shares, 0) AS current_week_shares,
       coalesce(current_month_plays, 0) AS current_month_plays,
       coalesce(current_month_skips, 0) AS current_month_skips,
       coalesce(current_month_likes, 0) AS current_month_likes,
       coalesce(current_month_dislikes, 0) AS current_month_dislikes,
       coalesce(current_month_shares, 0) AS current_month_shares,
       total_likes,
       total_dislikes,
       coalesce(wilson_score, 0.0) AS wilson_score
FROM listener_state
