SELECT DISTINCT * FROM play_log
