SELECT s.group_id, s.station_id, s.track_id, t.current_month_users AS context_month_users, t.current_month_skipusers AS context_month_skipusers
FROM station_track_state s JOIN track_totals t ON s.group_id = t.group_id AND s.track_id = t.track_id
