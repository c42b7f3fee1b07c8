SELECT p.ts, p.userId, p.sessionId, p.itemInSession, p.level, p.userAgent,
       s.song_id, s.artist_id, s.artist_location
FROM (SELECT * FROM play_log WHERE page = 'NextSong') p JOIN song_catalog s
  ON p.artist = s.artist_name AND p.song = s.title AND p.length = s.duration
