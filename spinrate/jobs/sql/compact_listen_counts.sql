SELECT group_id, station_id, track_id, user_id, date_type, startdate,
       CAST(sum(streams_count) AS BIGINT) AS streams_count,
       CAST(sum(skips_count) AS BIGINT) AS skips_count,
       CAST(sum(likes_count) AS BIGINT) AS likes_count,
       CAST(sum(dislikes_count) AS BIGINT) AS dislikes_count,
       CAST(sum(shares_count) AS BIGINT) AS shares_count
FROM listen_counts GROUP BY group_id, station_id, track_id, user_id, date_type, startdate
