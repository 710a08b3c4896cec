WITH w AS (SELECT DISTINCT * FROM listen_counts WHERE date_type = 'W'),
checked AS (
  SELECT w.group_id, w.station_id, w.track_id, w.user_id, w.startdate AS week_start, 'streams_count' AS metric, w.streams_count AS weekly_value, CAST(coalesce((SELECT sum(d.streams_count) FROM listen_counts d WHERE d.date_type = 'D' AND d.group_id = w.group_id AND d.station_id = w.station_id AND d.track_id = w.track_id AND d.user_id = w.user_id AND d.startdate BETWEEN w.startdate AND w.startdate + 6), 0) AS BIGINT) AS daily_sum FROM w
  UNION ALL
  SELECT w.group_id, w.station_id, w.track_id, w.user_id, w.startdate AS week_start, 'skips_count' AS metric, w.skips_count AS weekly_value, CAST(coalesce((SELECT sum(d.skips_count) FROM listen_counts d WHERE d.date_type = 'D' AND d.group_id = w.group_id AND d.station_id = w.station_id AND d.track_id = w.track_id AND d.user_id = w.user_id AND d.startdate BETWEEN w.startdate AND w.startdate + 6), 0) AS BIGINT) AS daily_sum FROM w
  UNION ALL
  SELECT w.group_id, w.station_id, w.track_id, w.user_id, w.startdate AS week_start, 'likes_count' AS metric, w.likes_count AS weekly_value, CAST(coalesce((SELECT sum(d.likes_count) FROM listen_counts d WHERE d.date_type = 'D' AND d.group_id = w.group_id AND d.station_id = w.station_id AND d.track_id = w.track_id AND d.user_id = w.user_id AND d.startdate BETWEEN w.startdate AND w.startdate + 6), 0) AS BIGINT) AS daily_sum FROM w
  UNION ALL
  SELECT w.group_id, w.station_id, w.track_id, w.user_id, w.startdate AS week_start, 'dislikes_count' AS metric, w.dislikes_count AS weekly_value, CAST(coalesce((SELECT sum(d.dislikes_count) FROM listen_counts d WHERE d.date_type = 'D' AND d.group_id = w.group_id AND d.station_id = w.station_id AND d.track_id = w.track_id AND d.user_id = w.user_id AND d.startdate BETWEEN w.startdate AND w.startdate + 6), 0) AS BIGINT) AS daily_sum FROM w
  UNION ALL
  SELECT w.group_id, w.station_id, w.track_id, w.user_id, w.startdate AS week_start, 'shares_count' AS metric, w.shares_count AS weekly_value, CAST(coalesce((SELECT sum(d.shares_count) FROM listen_counts d WHERE d.date_type = 'D' AND d.group_id = w.group_id AND d.station_id = w.station_id AND d.track_id = w.track_id AND d.user_id = w.user_id AND d.startdate BETWEEN w.startdate AND w.startdate + 6), 0) AS BIGINT) AS daily_sum FROM w
)
SELECT * FROM checked WHERE weekly_value IS NULL OR weekly_value <> daily_sum
