WITH v AS (
  SELECT epoch_us("timestamp") AS e,
         epoch_us("timestamp") - 1000 * CAST(round(coalesce(request_time, 0) * 1000) AS BIGINT) AS s
  FROM access_log
  WHERE "timestamp" IS NOT NULL
), seconds AS (
  SELECT e // 1000000 AS second, count(*) AS n FROM v GROUP BY 1
), hours AS (
  SELECT second // 3600 AS h, CAST(sum(n) AS BIGINT) AS request_count, max(n) AS max_per_second,
         arg_min(second, (-n, second)) AS busiest
  FROM seconds GROUP BY 1
), changes AS (
  SELECT s AS moment, 1 AS change FROM v WHERE s < e
  UNION ALL SELECT e, -1 FROM v WHERE s < e
  UNION ALL SELECT h * 3600000000, 0 FROM hours
), moments AS (
  SELECT moment, sum(sum(change)) OVER (ORDER BY moment) AS open FROM changes GROUP BY moment
)
SELECT make_timestamp(h * 3600000000) AT TIME ZONE 'UTC' AS hour, any_value(request_count) AS request_count,
       any_value(max_per_second) AS max_per_second, make_timestamp(any_value(busiest) * 1000000) AT TIME ZONE 'UTC' AS busiest_second,
       CAST(max(open) AS BIGINT) AS max_in_progress
FROM hours JOIN moments ON moment // 3600000000 = h
GROUP BY h
