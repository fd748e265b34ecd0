WITH r AS (
  SELECT remote_addr AS ip, "timestamp" AS t, coalesce(path, '') AS path,
         coalesce(body_bytes_sent, 0) AS bytes_sent, coalesce(status, 0) AS status
  FROM access_log WHERE remote_addr <> ''
), paused AS (
  SELECT *, lag(t) OVER (PARTITION BY ip ORDER BY t) AS before FROM r
), numbered AS (
  SELECT *, sum(CASE WHEN before IS NULL OR t - before > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
            OVER (PARTITION BY ip ORDER BY t) AS visit
  FROM paused
)
SELECT ip, min(t) AS visit_start, max(t) AS visit_end, count(*) AS requests, count(DISTINCT path) AS unique_paths,
       min({'at': epoch_us(t), 'path': path}).path AS entry_path,
       min({'at': -epoch_us(t), 'path': path}).path AS exit_path,
       sum(bytes_sent)::BIGINT AS total_bytes, count_if(status >= 400)::BIGINT AS errors
FROM numbered GROUP BY ip, visit
