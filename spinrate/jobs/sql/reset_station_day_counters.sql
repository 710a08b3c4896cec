SELECT group_id,
       station_id,
       track_id,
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
       CAST(0 AS BIGINT) AS current_day_users,
       CAST(0 AS BIGINT) AS current_day_skipusers,
       CAST(0 AS BIGINT) AS current_day_likeusers,
       CAST(0 AS BIGINT) AS current_day_dislikeusers,
       CAST(0 AS BIGINT) AS current_day_shareusers,
       current_week_users,
       current_week_skipusers,
       current_week_likeusers,
       current_week_dislikeusers,
       current_week_shareusers,
       current_month_users,
       current_month_skipusers,
       current_month_likeusers,
       current_month_dislikeusers,
       current_month_shareusers,
       total_likes,
       total_dislikes,
       wilson_score
FROM station_track_state
