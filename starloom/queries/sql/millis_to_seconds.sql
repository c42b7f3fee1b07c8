SELECT DISTINCT ts, ts / 1000 AS ts_seconds FROM play_log
