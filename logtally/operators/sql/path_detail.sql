WITH v AS (
  SELECT remote_addr AS ip, coalesce(method, '') AS method, coalesce(path, '') AS path,
         coalesce(protocol, '') AS protocol, coalesce(status, 0) AS status,
         coalesce(body_bytes_sent, 0) AS bytes_sent, coalesce(http_user_agent, '') AS user_agent,
         coalesce(http_referer, '') AS referer, coalesce(request_time, 0.0) AS request_time,
         coalesce(country, 'Unknown') AS country, coalesce(city, '') AS city,
         "timestamp", year, month, day, hour
  FROM access_log
), pw AS (SELECT * FROM v WHERE "timestamp" >= TIMESTAMPTZ '2026-03-02 00:00:00+00' AND path <> ''), ph AS (
  SELECT path, hod AS peak FROM (
    SELECT path, hod, row_number() OVER (PARTITION BY path ORDER BY n DESC, hod ASC) AS rn
    FROM (SELECT path, hour(timezone('UTC', "timestamp")) AS hod, count(*) AS n FROM pw GROUP BY 1, 2)
  ) WHERE rn = 1
),
ts AS (
  SELECT path, string_agg(CAST(status AS VARCHAR), ', ' ORDER BY rn) AS top_status_codes FROM (
    SELECT path, status, row_number() OVER (PARTITION BY path ORDER BY n DESC, status ASC) AS rn
    FROM (SELECT path, status, count(*) AS n FROM pw GROUP BY 1, 2)
  ) WHERE rn <= 3 GROUP BY path
), base AS (SELECT path, count(*)::BIGINT AS request_count,
         round(sum(CAST(round(request_time * 1000000) AS BIGINT)) / count(*) / 1000 * 100) / 100 AS avg_response_time,
         round(quantile_cont(request_time, 0.95) * 1000 * 100) / 100 AS p95_response_time,
         round(quantile_cont(request_time, 0.99) * 1000 * 100) / 100 AS p99_response_time,
         round(max(request_time) * 1000 * 100) / 100 AS max_response_time,
         count_if(request_time > 1)::BIGINT AS slow_request_count,
         round(count_if(request_time > 1) * 100.0::DOUBLE / count(*) * 100) / 100 AS slow_request_rate,
         round(avg(bytes_sent) / 1024 * 100) / 100 AS avg_response_size,
         round(count_if(status < 400) * 100.0::DOUBLE / count(*) * 100) / 100 AS success_rate FROM pw GROUP BY path)
SELECT base.*, ts.top_status_codes, lpad(CAST(ph.peak AS VARCHAR), 2, '0') || ':00' AS peak_hour
FROM base LEFT JOIN ts USING (path) LEFT JOIN ph USING (path)
