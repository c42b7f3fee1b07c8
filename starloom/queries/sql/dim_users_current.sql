SELECT user_id, first_name, last_name, gender, level, last_ts
FROM (
  SELECT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level, ts AS last_ts,
         row_number() OVER (PARTITION BY userId
                            ORDER BY ts DESC, level DESC NULLS LAST, firstName DESC NULLS LAST,
                                     lastName DESC NULLS LAST, gender DESC NULLS LAST) AS rn
  FROM play_log
  WHERE page = 'NextSong' AND ts IS NOT NULL AND userId IS NOT NULL AND userId <> ''
)
WHERE rn = 1
