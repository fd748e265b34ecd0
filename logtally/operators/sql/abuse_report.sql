WITH v AS (
  SELECT remote_addr AS ip, coalesce(method, '') AS method, coalesce(path, '') AS path,
         coalesce(protocol, '') AS protocol, coalesce(status, 0) AS status,
         coalesce(body_bytes_sent, 0) AS bytes_sent, coalesce(http_user_agent, '') AS user_agent,
         coalesce(http_referer, '') AS referer, coalesce(request_time, 0.0) AS request_time,
         coalesce(country, 'Unknown') AS country, coalesce(city, '') AS city,
         "timestamp", year, month, day, hour
  FROM access_log
), w AS (SELECT * FROM v WHERE "timestamp" >= TIMESTAMPTZ '2026-03-02 23:00:00+00'),
g AS (
  SELECT ip, count(*)::BIGINT AS request_count, count(DISTINCT path)::BIGINT AS unique_paths,
         avg(bytes_sent)::DOUBLE AS avg_bytes, max("timestamp") AS last_seen,
         count(*)::DOUBLE / ((epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) / 1e6 + 1) AS request_rate,
         count_if(status >= 400)::DOUBLE / count(*) AS error_rate,
         max(user_agent) AS user_agent
  FROM w GROUP BY ip HAVING count(*) > 100
),
texts AS (
  SELECT DISTINCT remote_addr AS t FROM access_log WHERE remote_addr IS NOT NULL AND remote_addr <> ''
  UNION
  SELECT DISTINCT split_part(network, '/', 1) FROM geo_networks
),
q AS (
  SELECT t,
         CASE WHEN regexp_full_match(t, '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){3}') THEN 4
              WHEN contains(t, ':') AND regexp_full_match(t, '[0-9A-Fa-f:.]+') THEN 6 END AS fam,
         regexp_extract(t, ':((?:[0-9]{1,3}\.){3}[0-9]{1,3})$', 1) AS quad
  FROM texts
),
v4 AS (
  SELECT t, 4 AS family,
         list_reduce(list_transform(string_split(t, '.'), lambda o: CAST(o AS UHUGEINT)), lambda x, y: x * 256 + y) AS value
  FROM q WHERE fam = 4
),
x6 AS (
  SELECT t,
         CASE WHEN quad = '' THEN t
              WHEN regexp_full_match(quad, '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){3}') THEN
                regexp_replace(t, '(?:[0-9]{1,3}\.){3}[0-9]{1,3}$', '')
                || printf('%x:%x',
                          CAST(split_part(quad, '.', 1) AS INTEGER) * 256 + CAST(split_part(quad, '.', 2) AS INTEGER),
                          CAST(split_part(quad, '.', 3) AS INTEGER) * 256 + CAST(split_part(quad, '.', 4) AS INTEGER))
         END AS x
  FROM q WHERE fam = 6
),
h6 AS (
  SELECT t, x, string_split(x, '::') AS halves FROM x6
  WHERE x IS NOT NULL AND regexp_full_match(x, '[0-9A-Fa-f:]+')
),
n6 AS (
  SELECT t, x, halves,
         CASE WHEN halves[1] = '' THEN [] ELSE string_split(halves[1], ':') END AS head,
         CASE WHEN len(halves) = 2 AND halves[2] <> '' THEN string_split(halves[2], ':') ELSE [] END AS tail
  FROM h6
),
g6 AS (
  SELECT t,
         CASE WHEN len(halves) = 1 THEN string_split(x, ':')
              WHEN len(halves) = 2 AND len(head) + len(tail) <= 7
                THEN list_concat(head, list_resize(['0'], 8 - len(head) - len(tail), '0'), tail) END AS groups
  FROM n6
),
v6 AS (
  SELECT t, list_reduce(list_transform(groups, lambda g: CAST('0x' || g AS UHUGEINT)), lambda x, y: x * 65536 + y) AS value
  FROM g6
  WHERE len(groups) = 8 AND list_bool_and(list_transform(groups, lambda g: regexp_full_match(g, '[0-9A-Fa-f]{1,4}')))
),
parsed AS (
  SELECT t, family, value FROM v4
  UNION ALL
  SELECT t,
         CASE WHEN value BETWEEN CAST(281470681743360 AS UHUGEINT) AND CAST(281474976710655 AS UHUGEINT) THEN 4 ELSE 6 END,
         CASE WHEN value BETWEEN CAST(281470681743360 AS UHUGEINT) AND CAST(281474976710655 AS UHUGEINT)
              THEN value - CAST(281470681743360 AS UHUGEINT) ELSE value END
  FROM v6
),
nets AS (
  SELECT p.family, n.country, n.registered_country, n.city,
         p.value // CAST(pow(2, CASE WHEN p.family = 4 THEN 32 ELSE 128 END - n.bits) AS UHUGEINT)
           * CAST(pow(2, CASE WHEN p.family = 4 THEN 32 ELSE 128 END - n.bits) AS UHUGEINT) AS lo,
         CAST(pow(2, CASE WHEN p.family = 4 THEN 32 ELSE 128 END - n.bits) AS UHUGEINT) AS size
  FROM (SELECT *, split_part(network, '/', 1) AS t, TRY_CAST(split_part(network, '/', 2) AS INTEGER) AS bits
        FROM geo_networks WHERE contains(network, '/')) n
  JOIN parsed p USING (t)
  WHERE n.bits IS NOT NULL AND n.bits <= CASE WHEN p.family = 4 THEN 32 ELSE 128 END
),
lookup AS (
  SELECT a.t AS ip,
         CASE WHEN nets.lo IS NULL THEN 'Unknown'
              WHEN coalesce(nets.country, '') <> '' THEN nets.country
              WHEN coalesce(nets.registered_country, '') <> '' THEN nets.registered_country
              ELSE 'Unknown' END AS country,
         CASE WHEN nets.lo IS NULL THEN '' ELSE coalesce(nets.city, '') END AS city
  FROM (SELECT DISTINCT remote_addr AS t FROM access_log WHERE remote_addr IS NOT NULL AND remote_addr <> '') a
  LEFT JOIN parsed p ON p.t = a.t
  LEFT JOIN nets ON nets.family = p.family AND p.value >= nets.lo AND p.value <= nets.lo + nets.size - 1
)
SELECT g.*, (g.request_rate > 100 OR g.error_rate > 0.5) AS is_suspicious,
       CASE WHEN g.ip IS NULL OR g.ip = '' THEN '' ELSE l.country END AS country,
       CASE WHEN g.ip IS NULL OR g.ip = '' THEN '' ELSE l.city END AS city
FROM g LEFT JOIN lookup l ON l.ip = g.ip
ORDER BY g.request_count DESC, g.ip ASC NULLS FIRST
LIMIT 100
