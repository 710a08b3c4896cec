SELECT c.* FROM listener_state c
WHERE c.state_date IS NOT NULL AND c.state_date <> DATE '{as_of}' AND NOT EXISTS (
  SELECT 1 FROM listen_counts uc WHERE uc.group_id = c.group_id AND uc.station_id = c.station_id AND uc.track_id = c.track_id AND uc.user_id = c.user_id AND uc.date_type = 'D' AND uc.startdate > DATE '{as_of}' - 40)
