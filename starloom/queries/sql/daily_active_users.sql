SELECT CAST(make_timestamp(CAST(trunc(ts / 1000) AS BIGINT) * 1000000) AS DATE) AS day, count(DISTINCT userId) AS users,
       count(DISTINCT sessionId) AS sessions, count(*) AS events
FROM play_log
WHERE ts IS NOT NULL AND userId IS NOT NULL AND userId <> ''
GROUP BY 1
