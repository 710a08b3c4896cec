SELECT f.* FROM listen_counts f WHERE EXISTS (SELECT 1 FROM listener_state s WHERE s.group_id = f.group_id AND s.station_id = f.station_id AND s.track_id = f.track_id AND s.user_id = f.user_id)
