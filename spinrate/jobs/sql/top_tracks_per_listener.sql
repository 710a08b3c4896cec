SELECT group_id, user_id, CAST(rank AS INTEGER) AS rank, station_id, track_id, wilson_score FROM (
  SELECT *, row_number() OVER (PARTITION BY group_id, user_id ORDER BY wilson_score DESC, station_id, track_id) AS rank
  FROM listener_state WHERE wilson_score IS NOT NULL AND wilson_score >= 0
) WHERE rank <= 5
