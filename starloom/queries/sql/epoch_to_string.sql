WITH s AS (SELECT ts, make_timestamp(CAST(trunc(ts / 1000) AS BIGINT) * 1000000) AS st FROM (SELECT DISTINCT ts FROM play_log))
SELECT ts, strftime(st, '%Y-%m-%d %H:%M:%S') AS start_time
FROM s
