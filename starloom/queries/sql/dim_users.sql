SELECT DISTINCT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM (SELECT * FROM play_log WHERE page = 'NextSong')
