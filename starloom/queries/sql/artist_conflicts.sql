SELECT artist_id, count(*) AS versions
FROM (SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude FROM song_catalog)
GROUP BY artist_id HAVING count(*) >= 2
