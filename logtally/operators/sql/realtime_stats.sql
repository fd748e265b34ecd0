WITH v AS (
  SELECT remote_addr AS ip, coalesce(method, '') AS method, coalesce(path, '') AS path,
         coalesce(protocol, '') AS protocol, coalesce(status, 0) AS status,
         coalesce(body_bytes_sent, 0) AS bytes_sent, coalesce(http_user_agent, '') AS user_agent,
         coalesce(http_referer, '') AS referer, coalesce(request_time, 0.0) AS request_time,
         coalesce(country, 'Unknown') AS country, coalesce(city, '') AS city,
         "timestamp", year, month, day, hour
  FROM access_log
), w AS (SELECT * FROM v WHERE "timestamp" >= TIMESTAMPTZ '2026-03-02 23:00:00+00')
SELECT count(*)::BIGINT AS total_requests,
       count(DISTINCT ip)::BIGINT AS unique_visitors,
       coalesce(sum(bytes_sent), 0)::BIGINT AS total_bytes,
       coalesce(avg(bytes_sent), 0.0)::DOUBLE AS avg_response_size,
       count_if(status >= 400)::BIGINT AS error_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE count_if(status >= 400)::DOUBLE / count(*) END AS error_rate,
       count(*)::DOUBLE / 3600 AS request_rate,
       count_if(status >= 500)::BIGINT AS server_errors,
       count_if(status >= 400 AND status < 500)::BIGINT AS client_errors,
       count_if(status < 400)::BIGINT AS success_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE count_if(status < 400)::DOUBLE / count(*) END AS success_rate
FROM w
