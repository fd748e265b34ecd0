WITH v AS (
  SELECT remote_addr AS ip, coalesce(method, '') AS method, coalesce(path, '') AS path,
         coalesce(protocol, '') AS protocol, coalesce(status, 0) AS status,
         coalesce(body_bytes_sent, 0) AS bytes_sent, coalesce(http_user_agent, '') AS user_agent,
         coalesce(http_referer, '') AS referer, coalesce(request_time, 0.0) AS request_time,
         coalesce(country, 'Unknown') AS country, coalesce(city, '') AS city,
         "timestamp", year, month, day, hour
  FROM access_log
), pw AS (SELECT * FROM v WHERE "timestamp" >= TIMESTAMPTZ '2026-03-02 00:00:00+00' AND path <> '')
SELECT path, count(*)::BIGINT AS request_count,
       round(sum(CAST(round(request_time * 1000000) AS BIGINT)) / count(*) / 1000 * 100) / 100 AS avg_time,
       round(quantile_cont(request_time, 0.5) * 1000 * 100) / 100 AS p50_time,
       round(quantile_cont(request_time, 0.9) * 1000 * 100) / 100 AS p90_time,
       round(quantile_cont(request_time, 0.95) * 1000 * 100) / 100 AS p95_time,
       round(quantile_cont(request_time, 0.99) * 1000 * 100) / 100 AS p99_time,
       round(max(request_time) * 1000 * 100) / 100 AS max_time,
       round(min(request_time) * 1000 * 100) / 100 AS min_time,
       coalesce(round(stddev_samp(request_time) * 1000 * 100) / 100, 0.0) AS std_dev_time,
       count_if(request_time > 1)::BIGINT AS slow_count,
       count_if(request_time > 3)::BIGINT AS very_slow_count,
       count_if(request_time > 10)::BIGINT AS timeout_count
FROM pw GROUP BY path
