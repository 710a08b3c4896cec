WITH u AS (
  SELECT group_id, track_id, user_id, sum(streams_count) AS plays, sum(skips_count) AS skips
  FROM listen_counts WHERE date_type = 'D' AND startdate > DATE '{as_of}' - 30
  GROUP BY group_id, track_id, user_id
)
SELECT group_id, track_id,
       CAST(count(*) FILTER (WHERE plays > 0) AS BIGINT) AS current_month_users,
       CAST(count(*) FILTER (WHERE skips > 0) AS BIGINT) AS current_month_skipusers
FROM u GROUP BY group_id, track_id
