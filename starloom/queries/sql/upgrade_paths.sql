WITH e AS (SELECT DISTINCT * FROM play_log WHERE ts IS NOT NULL AND userId <> ''),
m AS (SELECT userId, page, level, row_number() OVER w AS pos, count(*) FILTER (page = 'NextSong') OVER w AS play
      FROM e WINDOW w AS (PARTITION BY userId ORDER BY ts, sessionId, itemInSession, page, level ROWS UNBOUNDED PRECEDING)),
s AS (SELECT userId, play, min(pos) AS submitted FROM m WHERE page = 'Submit Upgrade' GROUP BY userId, play),
p AS (SELECT userId, string_agg(page, ' > ' ORDER BY pos) AS path
      FROM m JOIN s USING (userId, play) WHERE pos <= submitted GROUP BY userId, play
      HAVING arg_min(page, pos) = 'NextSong' AND arg_min(level, pos) = 'free')
SELECT path, count(*) AS upgrades, count(DISTINCT userId) AS users FROM p GROUP BY path
