WITH p AS (SELECT userId, make_timestamp(CAST(trunc(ts / 1000) AS BIGINT) * 1000000) AS st FROM (SELECT * FROM play_log WHERE page = 'NextSong' AND ts IS NOT NULL AND userId IS NOT NULL AND userId <> '')),
first AS (SELECT userId, min(st) AS f FROM p GROUP BY userId),
act AS (SELECT DISTINCT userId, year(st) AS y, month(st) AS m FROM p)
SELECT CAST(year(f) AS INTEGER) AS cohort_year, CAST(month(f) AS INTEGER) AS cohort_month,
       CAST((a.y - year(f)) * 12 + a.m - month(f) AS INTEGER) AS months_since, count(*) AS users
FROM act a JOIN first USING (userId)
GROUP BY 1, 2, 3
