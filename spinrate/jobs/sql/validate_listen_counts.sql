WITH numbered AS (
  SELECT group_id, station_id, track_id, user_id, date_type, startdate, streams_count, skips_count, likes_count, dislikes_count, shares_count,
         row_number() OVER (PARTITION BY group_id, station_id, track_id, user_id, date_type, startdate, streams_count, skips_count, likes_count, dislikes_count, shares_count) AS copy_no,
         count(*) OVER (PARTITION BY group_id, station_id, track_id, user_id, date_type, startdate) AS bucket_rows
  FROM listen_counts
),
tuples AS (
  SELECT group_id, station_id, track_id, user_id, date_type, startdate, count(*) AS n_tuples
  FROM (SELECT DISTINCT group_id, station_id, track_id, user_id, date_type, startdate, streams_count, skips_count, likes_count, dislikes_count, shares_count FROM listen_counts) d
  GROUP BY group_id, station_id, track_id, user_id, date_type, startdate
),
judged AS (
  SELECT n.*, CASE
      WHEN n.date_type NOT IN ('D', 'W', 'M') THEN 'bad_grain'
      WHEN n.startdate > DATE '{as_of}' THEN 'future_date'
      WHEN n.streams_count IS NULL OR n.skips_count IS NULL OR n.likes_count IS NULL OR n.dislikes_count IS NULL OR n.shares_count IS NULL THEN 'null_measure'
      WHEN n.streams_count < 0 OR n.skips_count < 0 OR n.likes_count < 0 OR n.dislikes_count < 0 OR n.shares_count < 0 THEN 'negative_measure'
      WHEN t.n_tuples > 1 THEN 'conflicting_key'
      WHEN n.copy_no > 1 THEN 'repeated_row'
    END AS reason
  FROM numbered n JOIN tuples t ON n.group_id IS NOT DISTINCT FROM t.group_id AND n.station_id IS NOT DISTINCT FROM t.station_id AND n.track_id IS NOT DISTINCT FROM t.track_id AND n.user_id IS NOT DISTINCT FROM t.user_id AND n.date_type IS NOT DISTINCT FROM t.date_type AND n.startdate IS NOT DISTINCT FROM t.startdate
)
SELECT group_id, station_id, track_id, user_id, date_type, startdate, streams_count, skips_count, likes_count, dislikes_count, shares_count, reason FROM judged WHERE reason IS NOT NULL
