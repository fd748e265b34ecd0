WITH v AS (
  SELECT remote_addr AS ip, coalesce(method, '') AS method, coalesce(path, '') AS path,
         coalesce(protocol, '') AS protocol, coalesce(status, 0) AS status,
         coalesce(body_bytes_sent, 0) AS bytes_sent, coalesce(http_user_agent, '') AS user_agent,
         coalesce(http_referer, '') AS referer, coalesce(request_time, 0.0) AS request_time,
         coalesce(country, 'Unknown') AS country, coalesce(city, '') AS city,
         "timestamp", year, month, day, hour
  FROM access_log
), w AS (SELECT * FROM v WHERE "timestamp" >= TIMESTAMPTZ '2026-02-24 00:00:00+00'),
d AS (SELECT strftime(timezone('UTC', "timestamp"), '%Y-%m-%d') AS date, ip, count(*) AS pv FROM w GROUP BY 1, 2),
f AS (SELECT ip, min(date) AS first_date FROM d WHERE ip IS NOT NULL GROUP BY ip),
x AS (
  SELECT d.date,
         count_if(d.ip IS NOT NULL AND f.first_date = d.date)::BIGINT AS new_uv,
         count_if(d.ip IS NOT NULL AND f.first_date < d.date)::BIGINT AS returning_uv,
         sum(d.pv)::BIGINT AS pv
  FROM d LEFT JOIN f ON d.ip = f.ip GROUP BY d.date
)
SELECT date, new_uv, returning_uv, (new_uv + returning_uv)::BIGINT AS total_uv, pv,
       CASE WHEN new_uv + returning_uv > 0 THEN round(pv / (new_uv + returning_uv) * 100) / 100 ELSE 0.0 END AS avg_pv_per_uv
FROM x ORDER BY date
