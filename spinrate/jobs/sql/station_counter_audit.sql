WITH e AS (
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
),
cmp AS (
  SELECT s.group_id, s.station_id, s.track_id, 'current_week_plays' AS counter_name, s.current_week_plays AS stored, e.current_week_plays AS expected FROM station_track_state s JOIN e ON s.group_id = e.group_id AND s.station_id = e.station_id AND s.track_id = e.track_id
  UNION ALL
  SELECT s.group_id, s.station_id, s.track_id, 'current_week_skips' AS counter_name, s.current_week_skips AS stored, e.current_week_skips AS expected FROM station_track_state s JOIN e ON s.group_id = e.group_id AND s.station_id = e.station_id AND s.track_id = e.track_id
  UNION ALL
  SELECT s.group_id, s.station_id, s.track_id, 'current_week_likes' AS counter_name, s.current_week_likes AS stored, e.current_week_likes AS expected FROM station_track_state s JOIN e ON s.group_id = e.group_id AND s.station_id = e.station_id AND s.track_id = e.track_id
  UNION ALL
  SELECT s.group_id, s.station_id, s.track_id, 'current_week_dislikes' AS counter_name, s.current_week_dislikes AS stored, e.current_week_dislikes AS expected FROM station_track_state s JOIN e ON s.group_id = e.group_id AND s.station_id = e.station_id AND s.track_id = e.track_id
  UNION ALL
  SELECT s.group_id, s.station_id, s.track_id, 'current_week_shares' AS counter_name, s.current_week_shares AS stored, e.current_week_shares AS expected FROM station_track_state s JOIN e ON s.group_id = e.group_id AND s.station_id = e.station_id AND s.track_id = e.track_id
  UNION ALL
  SELECT s.group_id, s.station_id, s.track_id, 'current_month_plays' AS counter_name, s.current_month_plays AS stored, e.current_month_plays AS expected FROM station_track_state s JOIN e ON s.group_id = e.group_id AND s.station_id = e.station_id AND s.track_id = e.track_id
  UNION ALL
  SELECT s.group_id, s.station_id, s.track_id, 'current_month_skips' AS counter_name, s.current_month_skips AS stored, e.current_month_skips AS expected FROM station_track_state s JOIN e ON s.group_id = e.group_id AND s.station_id = e.station_id AND s.track_id = e.track_id
  UNION ALL
  SELECT s.group_id, s.station_id, s.track_id, 'current_month_likes' AS counter_name, s.current_month_likes AS stored, e.current_month_likes AS expected FROM station_track_state s JOIN e ON s.group_id = e.group_id AND s.station_id = e.station_id AND s.track_id = e.track_id
  UNION ALL
  SELECT s.group_id, s.station_id, s.track_id, 'current_month_dislikes' AS counter_name, s.current_month_dislikes AS stored, e.current_month_dislikes AS expected FROM station_track_state s JOIN e ON s.group_id = e.group_id AND s.station_id = e.station_id AND s.track_id = e.track_id
  UNION ALL
  SELECT s.group_id, s.station_id, s.track_id, 'current_month_shares' AS counter_name, s.current_month_shares AS stored, e.current_month_shares AS expected FROM station_track_state s JOIN e ON s.group_id = e.group_id AND s.station_id = e.station_id AND s.track_id = e.track_id
  UNION ALL
  SELECT s.group_id, s.station_id, s.track_id, 'current_week_users' AS counter_name, s.current_week_users AS stored, e.current_week_users AS expected FROM station_track_state s JOIN e ON s.group_id = e.group_id AND s.station_id = e.station_id AND s.track_id = e.track_id
  UNION ALL
  SELECT s.group_id, s.station_id, s.track_id, 'current_week_skipusers' AS counter_name, s.current_week_skipusers AS stored, e.current_week_skipusers AS expected FROM station_track_state s JOIN e ON s.group_id = e.group_id AND s.station_id = e.station_id AND s.track_id = e.track_id
  UNION ALL
  SELECT s.group_id, s.station_id, s.track_id, 'current_week_likeusers' AS counter_name, s.current_week_likeusers AS stored, e.current_week_likeusers AS expected FROM station_track_state s JOIN e ON s.group_id = e.group_id AND s.station_id = e.station_id AND s.track_id = e.track_id
  UNION ALL
  SELECT s.group_id, s.station_id, s.track_id, 'current_week_dislikeusers' AS counter_name, s.current_week_dislikeusers AS stored, e.current_week_dislikeusers AS expected FROM station_track_state s JOIN e ON s.group_id = e.group_id AND s.station_id = e.station_id AND s.track_id = e.track_id
  UNION ALL
  SELECT s.group_id, s.station_id, s.track_id, 'current_week_shareusers' AS counter_name, s.current_week_shareusers AS stored, e.current_week_shareusers AS expected FROM station_track_state s JOIN e ON s.group_id = e.group_id AND s.station_id = e.station_id AND s.track_id = e.track_id
  UNION ALL
  SELECT s.group_id, s.station_id, s.track_id, 'current_month_users' AS counter_name, s.current_month_users AS stored, e.current_month_users AS expected FROM station_track_state s JOIN e ON s.group_id = e.group_id AND s.station_id = e.station_id AND s.track_id = e.track_id
  UNION ALL
  SELECT s.group_id, s.station_id, s.track_id, 'current_month_skipusers' AS counter_name, s.current_month_skipusers AS stored, e.current_month_skipusers AS expected FROM station_track_state s JOIN e ON s.group_id = e.group_id AND s.station_id = e.station_id AND s.track_id = e.track_id
  UNION ALL
  SELECT s.group_id, s.station_id, s.track_id, 'current_month_likeusers' AS counter_name, s.current_month_likeusers AS stored, e.current_month_likeusers AS expected FROM station_track_state s JOIN e ON s.group_id = e.group_id AND s.station_id = e.station_id AND s.track_id = e.track_id
  UNION ALL
  SELECT s.group_id, s.station_id, s.track_id, 'current_month_dislikeusers' AS counter_name, s.current_month_dislikeusers AS stored, e.current_month_dislikeusers AS expected FROM station_track_state s JOIN e ON s.group_id = e.group_id AND s.station_id = e.station_id AND s.track_id = e.track_id
  UNION ALL
  SELECT s.group_id, s.station_id, s.track_id, 'current_month_shareusers' AS counter_name, s.current_month_shareusers AS stored, e.current_month_shareusers AS expected FROM station_track_state s JOIN e ON s.group_id = e.group_id AND s.station_id = e.station_id AND s.track_id = e.track_id
)
SELECT * FROM cmp WHERE stored IS DISTINCT FROM expected
