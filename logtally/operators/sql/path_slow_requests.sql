WITH v AS (
  SELECT remote_addr AS ip, coalesce(method, '') AS method, coalesce(path, '') AS path,
         coalesce(protocol, '') AS protocol, coalesce(status, 0) AS status,
         coalesce(body_bytes_sent, 0) AS bytes_sent, coalesce(http_user_agent, '') AS user_agent,
         coalesce(http_referer, '') AS referer, coalesce(request_time, 0.0) AS request_time,
         coalesce(country, 'Unknown') AS country, coalesce(city, '') AS city,
         "timestamp", year, month, day, hour
  FROM access_log
), pw AS (SELECT * FROM v WHERE "timestamp" >= TIMESTAMPTZ '2026-03-02 00:00:00+00' AND path <> '')
SELECT path, "timestamp", response_time, status, size_kb, ip, user_agent, referer FROM (
  SELECT path, "timestamp", round(request_time * 1000 * 100) / 100 AS response_time, status,
         round(bytes_sent / 1024 * 100) / 100 AS size_kb, ip, user_agent, referer,
         row_number() OVER (PARTITION BY path ORDER BY request_time DESC, "timestamp" ASC NULLS FIRST,
                            ip ASC NULLS FIRST, user_agent ASC NULLS FIRST, referer ASC NULLS FIRST,
                            status ASC NULLS FIRST, round(bytes_sent / 1024 * 100) / 100 ASC NULLS FIRST) AS rn
  FROM pw WHERE request_time > 1
) WHERE rn <= 50
