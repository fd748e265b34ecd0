WITH v AS (
  SELECT remote_addr AS ip, coalesce(method, '') AS method, coalesce(path, '') AS path,
         coalesce(protocol, '') AS protocol, coalesce(status, 0) AS status,
         coalesce(body_bytes_sent, 0) AS bytes_sent, coalesce(http_user_agent, '') AS user_agent,
         coalesce(http_referer, '') AS referer, coalesce(request_time, 0.0) AS request_time,
         coalesce(country, 'Unknown') AS country, coalesce(city, '') AS city,
         "timestamp", year, month, day, hour
  FROM access_log
), w AS (SELECT * FROM v WHERE "timestamp" >= TIMESTAMPTZ '2026-03-02 00:00:00+00'),
c AS (SELECT status AS status_code, count(*)::BIGINT AS count FROM w GROUP BY status)
SELECT status_code, count, count * 100.0::DOUBLE / (SELECT count(*) FROM w) AS percentage,
       CASE WHEN status_code < 300 THEN 'success' WHEN status_code < 400 THEN 'redirect'
            WHEN status_code < 500 THEN 'client_error' ELSE 'server_error' END AS category
FROM c ORDER BY count DESC, status_code
