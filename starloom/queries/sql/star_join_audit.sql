WITH fact AS (
  SELECT DISTINCT l.ts, l.userId AS user_id, l.level, c.song_id, c.artist_id, l.sessionId, c.artist_location, l.userAgent
  FROM play_log l JOIN song_catalog c ON l.artist = c.artist_name AND l.song = c.title AND l.length = c.duration
  WHERE l.page = 'NextSong' AND l.ts IS NOT NULL
),
dimensions AS (
  SELECT 'songs' AS table_name, song_id AS id, count(*) AS n
  FROM (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog) GROUP BY ALL
  UNION ALL
  SELECT 'artists', artist_id, count(*)
  FROM (SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude FROM song_catalog)
  GROUP BY ALL
  UNION ALL
  SELECT 'users', userId, count(*)
  FROM (SELECT DISTINCT userId, firstName, lastName, gender, level FROM play_log WHERE page = 'NextSong') GROUP BY ALL
  UNION ALL
  SELECT DISTINCT 'time', CAST(ts AS VARCHAR), 1 FROM play_log WHERE page = 'NextSong'
),
ids AS (
  SELECT 'songs' AS table_name, song_id AS id FROM fact
  UNION ALL SELECT 'artists', artist_id FROM fact
  UNION ALL SELECT 'users', user_id FROM fact
  UNION ALL SELECT 'time', CAST(ts AS VARCHAR) FROM fact
)
SELECT i.table_name, count(*) AS fact_rows, count(*) FILTER (d.n IS NULL) AS unmatched,
       count(*) FILTER (d.n > 1) AS repeated, CAST(coalesce(sum(d.n), 0) AS BIGINT) AS joined_rows
FROM ids i LEFT JOIN dimensions d ON i.table_name = d.table_name AND i.id = d.id
GROUP BY i.table_name
