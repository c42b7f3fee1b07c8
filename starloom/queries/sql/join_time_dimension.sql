WITH plays AS (SELECT * FROM play_log WHERE page = 'NextSong' AND ts IS NOT NULL),
t AS (SELECT DISTINCT ts, make_timestamp(CAST(trunc(ts / 1000) AS BIGINT) * 1000000) AS st FROM plays)
SELECT p.ts, p.userId AS user_id, p.sessionId AS session_id, p.itemInSession AS item_in_session,
       CAST(year(t.st) AS INTEGER) AS year, CAST(month(t.st) AS INTEGER) AS month
FROM plays p JOIN t ON p.ts = t.ts
