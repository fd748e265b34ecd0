WITH v AS (
  SELECT remote_addr AS ip, coalesce(method, '') AS method, coalesce(path, '') AS path,
         coalesce(protocol, '') AS protocol, coalesce(status, 0) AS status,
         coalesce(body_bytes_sent, 0) AS bytes_sent, coalesce(http_user_agent, '') AS user_agent,
         coalesce(http_referer, '') AS referer, coalesce(request_time, 0.0) AS request_time,
         coalesce(country, 'Unknown') AS country, coalesce(city, '') AS city,
         "timestamp", year, month, day, hour
  FROM access_log
), w AS (
  SELECT CASE WHEN contains(user_agent, 'Chrome') THEN 'Chrome'
              WHEN contains(user_agent, 'Firefox') THEN 'Firefox'
              WHEN contains(user_agent, 'Safari') THEN 'Safari'
              WHEN contains(user_agent, 'Edge') THEN 'Edge'
              WHEN contains(user_agent, 'Mobile') OR contains(user_agent, 'Android') OR contains(user_agent, 'iPhone') THEN 'Mobile'
              WHEN contains(user_agent, 'bot') OR contains(user_agent, 'crawler') OR contains(user_agent, 'spider') THEN 'Crawler'
              ELSE 'Other' END AS browser_type, ip
  FROM v WHERE "timestamp" >= TIMESTAMPTZ '2026-03-02 00:00:00+00'
)
SELECT browser_type, count(*)::BIGINT AS count, count(DISTINCT ip)::BIGINT AS unique_ips,
       count(*) * 100.0::DOUBLE / (SELECT count(*) FROM w) AS percentage
FROM w GROUP BY browser_type ORDER BY count DESC, browser_type
