SELECT * FROM play_log WHERE page = 'NextSong'
