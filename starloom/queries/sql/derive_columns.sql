WITH s AS (SELECT ts, make_timestamp(CAST(trunc(ts / 1000) AS BIGINT) * 1000000) AS st FROM (SELECT * FROM play_log WHERE page = 'NextSong'))
SELECT ts, strftime(st, '%Y-%m-%d %H:%M:%S') AS start_time, CAST(year(st) AS INTEGER) AS year,
       CAST(month(st) AS INTEGER) AS month, CAST(weekofyear(st) AS INTEGER) AS week,
       CAST(dayofweek(st) + 1 AS INTEGER) AS weekday, CAST(day(st) AS INTEGER) AS day,
       CAST(hour(st) AS INTEGER) AS hour
FROM s
