WITH p AS (
  SELECT DISTINCT userId, ts, sessionId FROM play_log
  WHERE page = 'NextSong' AND ts IS NOT NULL AND userId IS NOT NULL AND userId <> ''
),
o AS (SELECT *, lag(ts) OVER (PARTITION BY userId ORDER BY ts) AS prev FROM p),
g AS (
  SELECT DISTINCT sessionId, userId,
         sum(CASE WHEN prev IS NULL OR ts - prev > 1800000 THEN 1 ELSE 0 END)
           OVER (PARTITION BY userId ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s
  FROM o
)
SELECT a.sessionId AS session_id, count(DISTINCT (a.userId, a.s)) AS gap_sessions,
       count(DISTINCT b.sessionId) AS app_sessions
FROM g a JOIN g b ON a.userId = b.userId AND a.s = b.s
GROUP BY a.sessionId
