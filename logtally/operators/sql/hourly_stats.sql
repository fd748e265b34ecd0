WITH v AS (
  SELECT remote_addr AS ip, coalesce(method, '') AS method, coalesce(path, '') AS path,
         coalesce(protocol, '') AS protocol, coalesce(status, 0) AS status,
         coalesce(body_bytes_sent, 0) AS bytes_sent, coalesce(http_user_agent, '') AS user_agent,
         coalesce(http_referer, '') AS referer, coalesce(request_time, 0.0) AS request_time,
         coalesce(country, 'Unknown') AS country, coalesce(city, '') AS city,
         "timestamp", year, month, day, hour
  FROM access_log
), w AS (SELECT * FROM v WHERE "timestamp" >= TIMESTAMPTZ '2026-02-24 00:00:00+00')
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', "timestamp"))) AS hour,
       count(*)::BIGINT AS request_count, count(DISTINCT ip)::BIGINT AS unique_ips,
       coalesce(sum(bytes_sent), 0)::BIGINT AS total_bytes,
       count_if(status >= 400)::BIGINT AS error_count,
       count(*)::DOUBLE / 3600 AS peak_rps
FROM w GROUP BY 1 ORDER BY 1
