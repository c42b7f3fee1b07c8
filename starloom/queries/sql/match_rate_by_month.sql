WITH p AS (SELECT *, EXISTS (SELECT 1 FROM song_catalog s
                  WHERE s.artist_name = q.artist AND s.title = q.song AND s.duration = q.length) AS hit
           FROM (SELECT * FROM play_log WHERE page = 'NextSong' AND ts IS NOT NULL) q)
SELECT CAST(year(make_timestamp(CAST(trunc(ts / 1000) AS BIGINT) * 1000000)) AS INTEGER) AS year, CAST(month(make_timestamp(CAST(trunc(ts / 1000) AS BIGINT) * 1000000)) AS INTEGER) AS month,
       count(*) AS plays, count(*) FILTER (WHERE hit) AS matched,
       count(*) FILTER (WHERE hit) / count(*) AS rate
FROM p GROUP BY 1, 2
