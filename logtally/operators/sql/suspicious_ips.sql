WITH v AS (
  SELECT remote_addr AS ip, coalesce(method, '') AS method, coalesce(path, '') AS path,
         coalesce(protocol, '') AS protocol, coalesce(status, 0) AS status,
         coalesce(body_bytes_sent, 0) AS bytes_sent, coalesce(http_user_agent, '') AS user_agent,
         coalesce(http_referer, '') AS referer, coalesce(request_time, 0.0) AS request_time,
         coalesce(country, 'Unknown') AS country, coalesce(city, '') AS city,
         "timestamp", year, month, day, hour
  FROM access_log
), w AS (SELECT * FROM v WHERE "timestamp" >= TIMESTAMPTZ '2026-03-02 23:00:00+00'),
g AS (
  SELECT ip, count(*)::BIGINT AS request_count, count(DISTINCT path)::BIGINT AS unique_paths,
         avg(bytes_sent)::DOUBLE AS avg_bytes, max("timestamp") AS last_seen,
         count(*)::DOUBLE / ((epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) / 1e6 + 1) AS request_rate,
         count_if(status >= 400)::DOUBLE / count(*) AS error_rate,
         max(user_agent) AS user_agent
  FROM w GROUP BY ip HAVING count(*) > 100
)
SELECT *, (request_rate > 100 OR error_rate > 0.5) AS is_suspicious
FROM g ORDER BY request_count DESC, ip ASC NULLS FIRST LIMIT 100
