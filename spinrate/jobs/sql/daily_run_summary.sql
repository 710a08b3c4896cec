SELECT 'rollover_listeners' AS step, 'ok' AS status, CAST(count(*) AS BIGINT) AS rows_matched
FROM listener_state c
WHERE c.state_date IS NOT NULL AND c.state_date <> DATE '{as_of}' AND EXISTS (SELECT 1 FROM listen_counts uc WHERE uc.group_id = c.group_id AND uc.station_id = c.station_id AND uc.track_id = c.track_id AND uc.user_id = c.user_id AND uc.date_type = 'D' AND uc.startdate > DATE '{as_of}' - 40)
UNION ALL
SELECT 'rollover_stations', 'ok', CAST(count(*) AS BIGINT)
FROM station_track_state c
WHERE c.state_date IS NOT NULL AND c.state_date <> DATE '{as_of}' AND EXISTS (SELECT 1 FROM listener_state uc WHERE uc.group_id = c.group_id AND uc.station_id = c.station_id AND uc.track_id = c.track_id)
UNION ALL
SELECT 'score_stations', 'ok', CAST(count(*) AS BIGINT)
FROM station_track_state s WHERE EXISTS (SELECT 1 FROM track_totals t WHERE s.group_id = t.group_id AND s.track_id = t.track_id)
UNION ALL
SELECT 'score_listeners', 'ok', CAST(count(*) AS BIGINT)
FROM listener_state s WHERE EXISTS (SELECT 1 FROM track_listener_totals t WHERE s.group_id = t.group_id AND s.track_id = t.track_id AND s.user_id = t.user_id)
