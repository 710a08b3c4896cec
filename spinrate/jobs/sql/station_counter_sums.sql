SELECT group_id, station_id, track_id,
       CAST(sum(current_week_plays) AS BIGINT) AS current_week_plays,
       CAST(sum(current_week_skips) AS BIGINT) AS current_week_skips,
       CAST(sum(current_week_likes) AS BIGINT) AS current_week_likes,
       CAST(sum(current_week_dislikes) AS BIGINT) AS current_week_dislikes,
       CAST(sum(current_week_shares) AS BIGINT) AS current_week_shares,
       CAST(sum(current_month_plays) AS BIGINT) AS current_month_plays,
       CAST(sum(current_month_skips) AS BIGINT) AS current_month_skips,
       CAST(sum(current_month_likes) AS BIGINT) AS current_month_likes,
       CAST(sum(current_month_dislikes) AS BIGINT) AS current_month_dislikes,
       CAST(sum(current_month_shares) AS BIGINT) AS current_month_shares
FROM listener_state GROUP BY group_id, station_id, track_id
