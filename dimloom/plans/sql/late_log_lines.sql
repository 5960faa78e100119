-- Lines per log file that arrived after their event day, and the largest delay.
WITH d AS (
  SELECT log_file,
         date_diff('day', CAST(make_timestamp(ts * 1000) AS DATE),
                   CAST(regexp_extract(log_file, '.*([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE)) AS delay
  FROM activity_log
)
SELECT log_file, count(*) AS lines, count(*) FILTER (WHERE delay > 0) AS late_lines,
       CAST(coalesce(max(delay) FILTER (WHERE delay > 0), 0) AS INTEGER) AS max_delay_days
FROM d GROUP BY log_file
