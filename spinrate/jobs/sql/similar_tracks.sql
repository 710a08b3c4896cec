WITH likes AS (
  SELECT group_id, track_id, user_id FROM listen_counts WHERE date_type = 'D'
  GROUP BY ALL HAVING sum(likes_count) > 0
), likers AS (
  SELECT group_id, track_id, count(*) AS n FROM likes GROUP BY ALL
), pairs AS (
  SELECT a.group_id, a.track_id, b.track_id AS other, count(*) AS shared
  FROM likes a JOIN likes b USING (group_id, user_id) WHERE a.track_id <> b.track_id GROUP BY ALL
), scored AS (
  SELECT p.*, a.n + b.n - shared AS total,
    (shared + 1.9208 - 1.96 * sqrt(shared * (total - shared) / total + 0.9604)) / (total + 3.8416) AS similarity
  FROM pairs p JOIN likers a ON a.group_id = p.group_id AND a.track_id = p.track_id
  JOIN likers b ON b.group_id = p.group_id AND b.track_id = other
)
SELECT group_id, track_id,
  row_number() OVER (PARTITION BY group_id, track_id ORDER BY round(similarity, 12) DESC, other) AS rank,
  other AS similar_track_id, shared AS shared_listeners, similarity
FROM scored QUALIFY rank <= 10
