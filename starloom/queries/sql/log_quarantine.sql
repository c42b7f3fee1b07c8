SELECT * FROM (
  SELECT *, CASE WHEN ts IS NULL THEN 'null_ts'
                 WHEN ts < 100000000000 THEN 'ts_not_ms'
                 WHEN page <> 'NextSong' AND lower(trim(page)) = 'nextsong' THEN 'page_spelling'
                 WHEN page = 'NextSong' AND (artist IS NULL OR song IS NULL OR length IS NULL) THEN 'play_missing_song'
            END AS reason
  FROM play_log) WHERE reason IS NOT NULL
