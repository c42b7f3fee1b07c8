WITH p AS (SELECT DISTINCT * FROM (SELECT * FROM play_log WHERE page = 'NextSong' AND ts IS NOT NULL AND userId IS NOT NULL AND userId <> '')),
o AS (SELECT userId, ts, level,
             row_number() OVER (PARTITION BY userId ORDER BY ts, level) AS rn,
             lag(level) OVER (PARTITION BY userId ORDER BY ts, level) AS prev
      FROM p),
g AS (SELECT *, sum(CASE WHEN prev IS NULL OR prev <> level THEN 1 ELSE 0 END)
                  OVER (PARTITION BY userId ORDER BY rn) AS grp FROM o),
runs AS (SELECT userId, grp, any_value(level) AS level, min(ts) AS valid_from, count(*) AS plays
         FROM g GROUP BY userId, grp)
SELECT userId AS user_id, level, valid_from,
       lead(valid_from) OVER (PARTITION BY userId ORDER BY grp) AS valid_to, plays
FROM runs
