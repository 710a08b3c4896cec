WITH u AS (
  SELECT group_id, station_id, startdate, user_id, sum(streams_count) AS plays, sum(skips_count) AS skips,
         sum(likes_count) AS likes, sum(dislikes_count) AS dislikes, sum(shares_count) AS shares
  FROM listen_counts WHERE date_type = 'D' GROUP BY group_id, station_id, startdate, user_id
)
SELECT group_id, station_id, startdate,
       CAST(sum(plays) AS BIGINT) AS plays, CAST(sum(skips) AS BIGINT) AS skips, CAST(sum(likes) AS BIGINT) AS likes,
       CAST(sum(dislikes) AS BIGINT) AS dislikes, CAST(sum(shares) AS BIGINT) AS shares,
       CAST(count(*) FILTER (WHERE plays > 0) AS BIGINT) AS listeners
FROM u GROUP BY group_id, station_id, startdate
