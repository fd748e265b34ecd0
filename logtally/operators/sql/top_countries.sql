WITH v AS (
  SELECT remote_addr AS ip, coalesce(method, '') AS method, coalesce(path, '') AS path,
         coalesce(protocol, '') AS protocol, coalesce(status, 0) AS status,
         coalesce(body_bytes_sent, 0) AS bytes_sent, coalesce(http_user_agent, '') AS user_agent,
         coalesce(http_referer, '') AS referer, coalesce(request_time, 0.0) AS request_time,
         coalesce(country, 'Unknown') AS country, coalesce(city, '') AS city,
         "timestamp", year, month, day, hour
  FROM access_log
), w AS (SELECT * FROM v WHERE "timestamp" >= TIMESTAMPTZ '2026-03-02 00:00:00+00')
SELECT country, count(*)::BIGINT AS request_count, count(DISTINCT ip)::BIGINT AS unique_ips,
       count(*) * 100.0::DOUBLE / (SELECT count(*) FROM w) AS percentage,
       count_if(status >= 400)::DOUBLE / count(*) AS error_rate
FROM w GROUP BY country
ORDER BY request_count DESC, country ASC
LIMIT 20
