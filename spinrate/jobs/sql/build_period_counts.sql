WITH days AS (
  SELECT *, min(startdate) OVER () AS oldest FROM listen_counts WHERE date_type = 'D'
), placed AS (
  SELECT 'W' AS grain, date_trunc('week', startdate)::DATE AS start, start + INTERVAL 7 DAY AS next, * FROM days
  UNION ALL
  SELECT 'M', date_trunc('month', startdate)::DATE AS start, start + INTERVAL 1 MONTH, * FROM days
)
SELECT group_id, station_id, track_id, user_id, grain AS date_type, start AS startdate,
  coalesce(sum(streams_count), 0)::BIGINT AS streams_count, coalesce(sum(skips_count), 0)::BIGINT AS skips_count,
  coalesce(sum(likes_count), 0)::BIGINT AS likes_count, coalesce(sum(dislikes_count), 0)::BIGINT AS dislikes_count,
  coalesce(sum(shares_count), 0)::BIGINT AS shares_count
FROM placed WHERE start >= oldest AND next <= DATE '{as_of}' GROUP BY ALL
