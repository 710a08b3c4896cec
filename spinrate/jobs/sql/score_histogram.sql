SELECT group_id, bin, CAST(count(*) AS BIGINT) AS station_rows FROM (
  SELECT group_id, CAST(CASE WHEN wilson_score IS NULL OR wilson_score < 0 THEN -1
                        ELSE least(CAST(floor(10 * wilson_score) AS INTEGER), 9) END AS INTEGER) AS bin
  FROM station_track_state
) GROUP BY group_id, bin
