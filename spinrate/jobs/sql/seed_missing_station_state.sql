WITH a AS (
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
       CAST(sum(current_month_shares) AS BIGINT) AS current_month_shares,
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
)
SELECT a.group_id,
       a.station_id,
       a.track_id,
       DATE '{as_of}' AS state_date,
       CAST(0 AS BIGINT) AS current_day_plays,
       CAST(0 AS BIGINT) AS current_day_skips,
       CAST(0 AS BIGINT) AS current_day_likes,
       CAST(0 AS BIGINT) AS current_day_dislikes,
       CAST(0 AS BIGINT) AS current_day_shares,
       a.current_week_plays,
       a.current_week_skips,
       a.current_week_likes,
       a.current_week_dislikes,
       a.current_week_shares,
       a.current_month_plays,
       a.current_month_skips,
       a.current_month_likes,
       a.current_month_dislikes,
       a.current_month_shares,
       CAST(0 AS BIGINT) AS current_day_users,
       CAST(0 AS BIGINT) AS current_day_skipusers,
       CAST(0 AS BIGINT) AS current_day_likeusers,
       CAST(0 AS BIGINT) AS current_day_dislikeusers,
       CAST(0 AS BIGINT) AS current_day_shareusers,
       a.current_week_users,
       a.current_week_skipusers,
       a.current_week_likeusers,
       a.current_week_dislikeusers,
       a.current_week_shareusers,
       a.current_month_users,
       a.current_month_skipusers,
       a.current_month_likeusers,
       a.current_month_dislikeusers,
       a.current_month_shareusers,
       CAST(0 AS BIGINT) AS total_likes,
       CAST(0 AS BIGINT) AS total_dislikes,
       CAST(NULL AS DOUBLE) AS wilson_score
FROM a WHERE NOT EXISTS (SELECT 1 FROM station_track_state s WHERE s.group_id = a.group_id AND s.station_id = a.station_id AND s.track_id = a.track_id)
