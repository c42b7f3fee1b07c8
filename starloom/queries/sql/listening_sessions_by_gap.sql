WITH p AS (
  SELECT DISTINCT * FROM play_log
  WHERE page = 'NextSong' AND ts IS NOT NULL AND userId IS NOT NULL AND userId <> ''
),
o AS (SELECT userId, ts, lag(ts) OVER (PARTITION BY userId ORDER BY ts) AS prev FROM p),
g AS (
  SELECT userId, ts,
         sum(CASE WHEN prev IS NULL OR ts - prev > 1800000 THEN 1 ELSE 0 END)
           OVER (PARTITION BY userId ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s
  FROM o
)
SELECT userId AS user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS plays
FROM g GROUP BY userId, s
