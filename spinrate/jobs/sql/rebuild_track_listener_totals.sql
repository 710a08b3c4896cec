SELECT group_id, track_id, user_id,
       CAST(sum(streams_count) AS BIGINT) AS current_month_plays,
       CAST(sum(skips_count) AS BIGINT) AS current_month_skips
FROM listen_counts WHERE date_type = 'D' AND startdate > DATE '{as_of}' - 30
GROUP BY group_id, track_id, user_id
