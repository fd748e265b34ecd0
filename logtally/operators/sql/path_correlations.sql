WITH v AS (
  SELECT remote_addr AS ip, coalesce(method, '') AS method, coalesce(path, '') AS path,
         coalesce(protocol, '') AS protocol, coalesce(status, 0) AS status,
         coalesce(body_bytes_sent, 0) AS bytes_sent, coalesce(http_user_agent, '') AS user_agent,
         coalesce(http_referer, '') AS referer, coalesce(request_time, 0.0) AS request_time,
         coalesce(country, 'Unknown') AS country, coalesce(city, '') AS city,
         "timestamp", year, month, day, hour
  FROM access_log
), pw AS (SELECT * FROM v WHERE "timestamp" >= TIMESTAMPTZ '2026-03-02 00:00:00+00' AND path <> ''),
x AS (SELECT path, request_time::DOUBLE AS rt, bytes_sent::DOUBLE AS size, status::DOUBLE AS st,
             hour(timezone('UTC', "timestamp"))::DOUBLE AS hod FROM pw)
SELECT path,
       CASE WHEN min(rt) < max(rt) AND min(size) < max(size)
            THEN greatest(-1.0, least(1.0, coalesce(CASE WHEN isfinite(covar_pop(rt, size) / (stddev_pop(rt) * stddev_pop(size)))
                                                    THEN covar_pop(rt, size) / (stddev_pop(rt) * stddev_pop(size)) END, 0.0)))
            ELSE 0.0 END AS size_time_correlation,
       CASE WHEN min(rt) < max(rt) AND min(st) < max(st)
            THEN greatest(-1.0, least(1.0, coalesce(CASE WHEN isfinite(covar_pop(rt, st) / (stddev_pop(rt) * stddev_pop(st)))
                                                    THEN covar_pop(rt, st) / (stddev_pop(rt) * stddev_pop(st)) END, 0.0)))
            ELSE 0.0 END AS status_time_correlation,
       CASE WHEN min(rt) < max(rt) AND min(hod) < max(hod)
            THEN greatest(-1.0, least(1.0, coalesce(CASE WHEN isfinite(covar_pop(rt, hod) / (stddev_pop(rt) * stddev_pop(hod)))
                                                    THEN covar_pop(rt, hod) / (stddev_pop(rt) * stddev_pop(hod)) END, 0.0)))
            ELSE 0.0 END AS hour_time_correlation
FROM x GROUP BY path
