WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_ts) AS rn FROM listen_log
),
judged AS (
  SELECT *, CASE
      WHEN user_id IS NULL THEN 'null_user'
      WHEN NOT (action IS NOT NULL AND lower(trim(action, ' 	
' || chr(11))) IN ('play', 'skip', 'like', 'dislike', 'share')) THEN 'unknown_action'
      WHEN received_ts < event_ts THEN 'clock_skew'
      WHEN epoch_us(received_ts) > ((CAST(floor(epoch_us(event_ts) / 86400000000.0) AS BIGINT) + 3) * 86400000000) THEN 'too_late'
      WHEN rn > 1 THEN 'repeated_delivery'
    END AS reason
  FROM numbered
)
SELECT event_id, event_ts, received_ts, group_id, station_id, track_id, user_id, action, position_ms, client, reason FROM judged WHERE reason IS NOT NULL
