WITH RECURSIVE links AS (
  SELECT DISTINCT a.song_id AS a, b.song_id AS b
  FROM song_catalog a JOIN song_catalog b
    ON a.artist_name = b.artist_name AND a.title = b.title AND a.duration = b.duration
),
reached AS (
  SELECT DISTINCT song_id, song_id AS other FROM song_catalog
  UNION
  SELECT r.song_id, l.b FROM reached r JOIN links l ON l.a = r.other
)
SELECT song_id, min(other) AS master_id, count(*) AS ids FROM reached GROUP BY song_id
