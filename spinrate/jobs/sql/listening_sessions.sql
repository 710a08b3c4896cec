WITH firsts AS (
  SELECT *, lower(trim(coalesce(action, ''), ' ' || chr(9) || chr(10) || chr(13))) AS act FROM listen_log
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_ts) = 1
), events AS (
  SELECT * FROM firsts WHERE user_id IS NOT NULL
), gaps AS (
  SELECT *, event_ts - lag(event_ts) OVER listener > INTERVAL 30 MINUTE AS late FROM events
  WINDOW listener AS (PARTITION BY group_id, station_id, user_id ORDER BY event_ts)
), numbered AS (
  SELECT *, count_if(coalesce(late, false)) OVER (PARTITION BY group_id, station_id, user_id ORDER BY event_ts) AS number FROM gaps
)
SELECT group_id, station_id, user_id, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS events,
  count(DISTINCT track_id) AS tracks, count_if(act = 'play') AS plays, count_if(act = 'skip') AS skips
FROM numbered GROUP BY group_id, station_id, user_id, number
