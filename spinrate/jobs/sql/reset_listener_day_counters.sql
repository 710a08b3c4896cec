SELECT group_id,
       station_id,
       track_id,
       user_id,
       DATE '{as_of}' AS state_date,
       CAST(0 AS BIGINT) AS current_day_plays,
       CAST(0 AS BIGINT) AS current_day_skips,
       CAST(0 AS BIGINT) AS current_day_likes,
       CAST(0 AS BIGINT) AS current_day_dislikes,
       CAST(0 AS BIGINT) AS current_day_shares,
       current_week_plays,
       current_week_skips,
       current_week_likes,
       current_week_dislikes,
       current_week_shares,
       current_month_plays,
       current_month_skips,
       current_month_likes,
       current_month_dislikes,
       current_month_shares,
       total_likes,
       total_dislikes,
       wilson_score
FROM listener_state
