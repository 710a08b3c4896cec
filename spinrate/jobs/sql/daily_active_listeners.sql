WITH u AS (
  SELECT group_id, startdate, user_id, sum(streams_count) AS plays
  FROM listen_counts WHERE date_type = 'D' GROUP BY group_id, startdate, user_id
)
SELECT group_id, startdate, CAST(sum(plays) AS BIGINT) AS plays,
       CAST(count(*) FILTER (WHERE plays > 0) AS BIGINT) AS active_listeners
FROM u GROUP BY group_id, startdate
