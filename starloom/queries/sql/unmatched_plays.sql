SELECT artist, song, length, count(*) AS plays
FROM (SELECT * FROM play_log WHERE page = 'NextSong') p
WHERE NOT EXISTS (SELECT 1 FROM song_catalog s
                  WHERE s.artist_name = p.artist AND s.title = p.song AND s.duration = p.length)
GROUP BY artist, song, length
