SELECT CAST(make_timestamp(CAST(trunc(ts / 1000) AS BIGINT) * 1000000) AS DATE) AS day, level,
       count(*) AS plays, count(DISTINCT userId) AS listeners
FROM play_log
WHERE page = 'NextSong' AND ts IS NOT NULL AND userId IS NOT NULL AND userId <> ''
GROUP BY 1, 2
