SELECT userId AS user_id, count(*) AS plays,
       count(DISTINCT CASE WHEN artist IS NOT NULL AND song IS NOT NULL THEN (artist, song) END) AS distinct_songs,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT * FROM play_log WHERE page = 'NextSong' AND ts IS NOT NULL AND userId IS NOT NULL AND userId <> '')
GROUP BY userId
