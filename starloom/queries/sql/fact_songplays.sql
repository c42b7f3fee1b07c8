WITH plays AS (SELECT * FROM play_log WHERE page = 'NextSong' AND ts IS NOT NULL)
SELECT DISTINCT p.ts, CAST(year(make_timestamp(CAST(trunc(p.ts / 1000) AS BIGINT) * 1000000)) AS INTEGER) AS year,
       CAST(month(make_timestamp(CAST(trunc(p.ts / 1000) AS BIGINT) * 1000000)) AS INTEGER) AS month,
       p.userId AS user_id, p.level, s.song_id, s.artist_id, p.sessionId AS session_id,
       s.artist_location, p.userAgent AS user_agent
FROM plays p JOIN song_catalog s
  ON p.artist = s.artist_name AND p.song = s.title AND p.length = s.duration
