SELECT l.artist, l.song, l.length, c.song_id, l.plays
FROM (
  SELECT artist, song, length, count(*) AS plays FROM play_log WHERE page = 'NextSong' GROUP BY ALL
) l
JOIN (SELECT DISTINCT nfc_normalize(artist_name) AS artist, nfc_normalize(title) AS song, duration, song_id FROM song_catalog) c
  ON nfc_normalize(l.artist) = c.artist AND nfc_normalize(l.song) = c.song AND l.length = c.duration
WHERE NOT EXISTS (
  SELECT 1 FROM song_catalog e WHERE e.artist_name = l.artist AND e.title = l.song AND e.duration = l.length
)
