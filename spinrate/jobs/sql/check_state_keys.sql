SELECT 'listener_state' AS table_name, group_id, station_id, track_id, user_id, CAST(count(*) AS BIGINT) AS copies
FROM listener_state GROUP BY group_id, station_id, track_id, user_id HAVING count(*) > 1
UNION ALL
SELECT 'station_track_state', group_id, station_id, track_id, CAST(NULL AS BIGINT), CAST(count(*) AS BIGINT)
FROM station_track_state GROUP BY group_id, station_id, track_id HAVING count(*) > 1
