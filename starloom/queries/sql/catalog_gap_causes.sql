WITH counts AS (
  SELECT artist, song, length, count(*) AS plays FROM play_log WHERE page = 'NextSong' GROUP BY ALL
),
unmatched AS (
  SELECT * FROM counts c
  WHERE NOT EXISTS (SELECT 1 FROM song_catalog s
                    WHERE s.artist_name = c.artist AND s.title = c.song AND s.duration = c.length)
),
caused AS (
  SELECT plays, CASE
      WHEN artist IS NULL OR song IS NULL OR length IS NULL THEN 'missing_fields'
      WHEN EXISTS (SELECT 1 FROM song_catalog s WHERE s.artist_name = u.artist AND s.title = u.song) THEN 'length_drift'
      WHEN EXISTS (SELECT 1 FROM song_catalog s
                   WHERE lower(trim(s.artist_name)) = lower(trim(u.artist)) AND lower(trim(s.title)) = lower(trim(u.song))) THEN 'name_variant'
      ELSE 'song_absent' END AS cause
  FROM unmatched u
)
SELECT cause, sum(plays) AS plays, count(*) AS triples FROM caused GROUP BY cause
