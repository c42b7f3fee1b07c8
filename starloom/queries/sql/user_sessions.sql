SELECT sessionId AS session_id, max(userId) AS user_id, min(ts) AS first_ts, max(ts) AS last_ts,
       max(ts) - min(ts) AS duration_ms, count(*) AS events,
       count(*) FILTER (WHERE page = 'NextSong') AS plays
FROM (SELECT DISTINCT * FROM play_log)
GROUP BY sessionId
