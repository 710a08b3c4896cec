WITH first AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_ts) AS rn FROM listen_log) WHERE rn = 1
)
SELECT group_id, (DATE '1970-01-01' + CAST(floor(epoch_us(event_ts) / 86400000000.0) AS INTEGER)) AS event_date,
       CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE epoch_us(received_ts) - epoch_us(event_ts) > 3600000000) AS BIGINT) AS delayed_events,
       CAST(count(*) FILTER (WHERE epoch_us(received_ts) > ((CAST(floor(epoch_us(event_ts) / 86400000000.0) AS BIGINT) + 3) * 86400000000)) AS BIGINT) AS late_events
FROM first GROUP BY group_id, (DATE '1970-01-01' + CAST(floor(epoch_us(event_ts) / 86400000000.0) AS INTEGER))
