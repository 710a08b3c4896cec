SELECT s.group_id, s.station_id, s.track_id, s.user_id, t.current_month_plays AS context_month_plays, t.current_month_skips AS context_month_skips
FROM listener_state s JOIN track_listener_totals t ON s.group_id = t.group_id AND s.track_id = t.track_id AND s.user_id = t.user_id
