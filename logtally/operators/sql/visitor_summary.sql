WITH v AS (
  SELECT remote_addr AS ip, coalesce(method, '') AS method, coalesce(path, '') AS path,
         coalesce(protocol, '') AS protocol, coalesce(status, 0) AS status,
         coalesce(body_bytes_sent, 0) AS bytes_sent, coalesce(http_user_agent, '') AS user_agent,
         coalesce(http_referer, '') AS referer, coalesce(request_time, 0.0) AS request_time,
         coalesce(country, 'Unknown') AS country, coalesce(city, '') AS city,
         "timestamp", year, month, day, hour
  FROM access_log
), w AS (SELECT * FROM v WHERE "timestamp" >= TIMESTAMPTZ '2026-02-24 00:00:00+00' AND ip IS NOT NULL AND ip <> ''),
p AS (SELECT ip, count(*) AS pv, min("timestamp") AS first_seen FROM w GROUP BY ip),
s AS (
  SELECT count(*)::BIGINT AS total_uv, coalesce(sum(pv), 0)::BIGINT AS total_pv,
         count_if(DATE '2026-03-03' - CAST(timezone('UTC', first_seen) AS DATE) <= 1)::BIGINT AS new_uv,
         count_if(pv = 1)::BIGINT AS single
  FROM p
)
SELECT total_uv, total_pv, new_uv, (total_uv - new_uv)::BIGINT AS returning_uv,
       CASE WHEN total_uv = 0 THEN 0.0 ELSE new_uv * 100.0::DOUBLE / total_uv END AS new_uv_ratio,
       CASE WHEN total_uv = 0 THEN 0.0 ELSE round(total_pv / total_uv * 100) / 100 END AS avg_pv_per_user,
       CASE WHEN total_uv = 0 THEN 0.0 ELSE single * 100.0::DOUBLE / total_uv END AS bounce_rate
FROM s
