WITH r AS (
  SELECT file_path, CAST(regexp_extract(file_path, '(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS file_day,
         CASE WHEN ts IS NOT NULL AND ts >= 100000000000
              THEN date_diff('day', CAST(make_timestamp(CAST(trunc(ts / 1000) AS BIGINT) * 1000000) AS DATE),
                             CAST(regexp_extract(file_path, '(\d{4}-\d{2}-\d{2})', 1) AS DATE)) END AS days_late
  FROM play_log
)
SELECT file_path, file_day, count(*) AS rows, count(*) FILTER (WHERE days_late > 0) AS late_rows,
       CAST(max(days_late) FILTER (WHERE days_late > 0) AS INTEGER) AS max_days_late
FROM r GROUP BY file_path, file_day
