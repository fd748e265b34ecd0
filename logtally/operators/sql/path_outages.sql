WITH v AS (
  SELECT path, "timestamp" AS ts, coalesce(status, 0) AS status, remote_addr AS ip
  FROM access_log
  WHERE coalesce(path, '') <> ''
), ordered AS (
  SELECT *, row_number() OVER (PARTITION BY path ORDER BY ts, status) AS place,
         lead(ts) OVER (PARTITION BY path ORDER BY ts, status) AS next_ts
  FROM v
), failures AS (
  SELECT *, place - row_number() OVER (PARTITION BY path ORDER BY place) AS run
  FROM ordered
  WHERE status >= 500
)
SELECT path, min(ts) AS first_failure, max(ts) AS last_failure, arg_max_null(next_ts, place) AS recovered_at,
       count(*) AS failed_requests, count(DISTINCT ip) AS unique_ips
FROM failures
GROUP BY path, run
HAVING count(*) >= 2
