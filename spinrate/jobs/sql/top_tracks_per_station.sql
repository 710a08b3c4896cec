SELECT group_id, station_id, CAST(rank AS INTEGER) AS rank, track_id, wilson_score FROM (
  SELECT *, row_number() OVER (PARTITION BY group_id, station_id ORDER BY wilson_score DESC, track_id) AS rank
  FROM station_track_state WHERE wilson_score IS NOT NULL AND wilson_score >= 0
) WHERE rank <= 10
