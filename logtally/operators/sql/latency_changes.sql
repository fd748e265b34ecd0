WITH v AS (
  SELECT path, request_time, "timestamp" >= TIMESTAMPTZ '2026-03-02 00:00:00+00' AS recent
  FROM access_log
  WHERE "timestamp" >= TIMESTAMPTZ '2026-02-23 00:00:00+00' AND path <> '' AND request_time > 0
), p AS (
  SELECT path, count_if(recent)::BIGINT AS request_count, count_if(NOT recent)::BIGINT AS baseline_count,
         quantile_cont(request_time, 0.95) FILTER (recent) * 1000 AS p95_time,
         quantile_cont(request_time, 0.95) FILTER (NOT recent) * 1000 AS baseline_p95_time
  FROM v GROUP BY path
)
SELECT *, 100 * (p95_time / baseline_p95_time - 1) AS change_percent
FROM p WHERE request_count >= 10 AND baseline_count >= 10
