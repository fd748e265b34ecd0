WITH v AS (
  SELECT remote_addr AS ip, coalesce(method, '') AS method, coalesce(path, '') AS path,
         coalesce(protocol, '') AS protocol, coalesce(status, 0) AS status,
         coalesce(body_bytes_sent, 0) AS bytes_sent, coalesce(http_user_agent, '') AS user_agent,
         coalesce(http_referer, '') AS referer, coalesce(request_time, 0.0) AS request_time,
         coalesce(country, 'Unknown') AS country, coalesce(city, '') AS city,
         "timestamp", year, month, day, hour
  FROM access_log
), w AS (SELECT * FROM v WHERE "timestamp" >= TIMESTAMPTZ '2026-03-02 00:00:00+00' AND ip IS NOT NULL AND ip <> '')
SELECT ip, count(*)::BIGINT AS request_count, count(DISTINCT path)::BIGINT AS unique_paths,
       avg(bytes_sent)::DOUBLE AS avg_bytes, count_if(status >= 400)::BIGINT AS errors,
       count_if(status >= 400)::DOUBLE / count(*) AS error_rate,
       sum(bytes_sent)::DOUBLE / (24 * 3600) AS bytes_rate
FROM w GROUP BY ip
ORDER BY request_count DESC, ip ASC
LIMIT 10
