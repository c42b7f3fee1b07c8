SELECT DISTINCT p.ts, p.userId AS user_id, p.level, s.song_id, s.artist_id,
       p.sessionId AS session_id, s.artist_location, p.userAgent AS user_agent
FROM (SELECT * FROM play_log WHERE page = 'NextSong') p JOIN song_catalog s
  ON p.artist = s.artist_name AND p.song = s.title AND p.length = s.duration
