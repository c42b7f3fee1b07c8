WITH r AS (SELECT * FROM play_log WHERE ts IS NOT NULL AND userId IS NOT NULL AND userId <> ''),
c AS (SELECT userId, min(ts) AS cancel_ts FROM r WHERE page = 'Cancellation Confirmation' GROUP BY userId),
p AS (SELECT DISTINCT * FROM r WHERE page = 'NextSong')
SELECT c.userId AS user_id, c.cancel_ts,
       (SELECT count(*) FROM p WHERE p.userId = c.userId AND p.ts < c.cancel_ts) AS plays_before
FROM c
