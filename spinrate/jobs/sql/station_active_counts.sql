SELECT group_id, station_id, track_id,
       CAST(count(*) FILTER (WHERE current_week_plays > 0) AS BIGINT) AS current_week_users,
       CAST(count(*) FILTER (WHERE current_week_skips > 0) AS BIGINT) AS current_week_skipusers,
       CAST(count(*) FILTER (WHERE current_week_likes > 0) AS BIGINT) AS current_week_likeusers,
       CAST(count(*) FILTER (WHERE current_week_dislikes > 0) AS BIGINT) AS current_week_dislikeusers,
       CAST(count(*) FILTER (WHERE current_week_shares > 0) AS BIGINT) AS current_week_shareusers,
       CAST(count(*) FILTER (WHERE current_month_plays > 0) AS BIGINT) AS current_month_users,
       CAST(count(*) FILTER (WHERE current_month_skips > 0) AS BIGINT) AS current_month_skipusers,
       CAST(count(*) FILTER (WHERE current_month_likes > 0) AS BIGINT) AS current_month_likeusers,
       CAST(count(*) FILTER (WHERE current_month_dislikes > 0) AS BIGINT) AS current_month_dislikeusers,
       CAST(count(*) FILTER (WHERE current_month_shares > 0) AS BIGINT) AS current_month_shareusers
FROM listener_state GROUP BY group_id, station_id, track_id
