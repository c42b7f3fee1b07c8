SELECT song_id, count(*) AS versions, sum(n) AS records
FROM (SELECT song_id, title, artist_id, year, duration, count(*) AS n FROM song_catalog GROUP BY ALL)
GROUP BY song_id HAVING count(*) >= 2
