WITH best AS (
  SELECT group_id, track_id, max(wilson_score) AS best_score, CAST(count(*) AS BIGINT) AS stations
  FROM station_track_state WHERE wilson_score IS NOT NULL AND wilson_score >= 0
  GROUP BY group_id, track_id
)
SELECT group_id, CAST(rank AS INTEGER) AS rank, track_id, best_score, stations FROM (
  SELECT *, row_number() OVER (PARTITION BY group_id ORDER BY best_score DESC, track_id) AS rank FROM best
) WHERE rank <= 20
