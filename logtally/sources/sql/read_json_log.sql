WITH j AS (
  SELECT line_id, message AS m
  FROM json_lines
  WHERE json_valid(message) AND json_type(message) = 'OBJECT'
), p AS (
  SELECT line_id, m,
         try_strptime(json_extract_string(m, '$.time_local'), '%d/%b/%Y:%H:%M:%S %z') AS ts,
         string_split(json_extract_string(m, '$.request'), ' ') AS parts,
         json_extract_string(m, '$.status') AS status_text
  FROM j
)
SELECT line_id,
       json_extract_string(m, '$.remote_addr') AS remote_addr,
       ts AS "timestamp",
       CASE WHEN len(parts) >= 3 THEN parts[1] END AS method,
       CASE WHEN len(parts) >= 3 THEN split_part(parts[2], '?', 2) END AS query_string,
       CASE WHEN len(parts) >= 3 THEN split_part(parts[2], '?', 1) END AS path,
       CASE WHEN len(parts) >= 3 THEN parts[3] END AS protocol,
       CASE WHEN regexp_full_match(status_text, '[0-9]+') THEN TRY_CAST(status_text AS INTEGER) END AS status,
       TRY_CAST(json_extract_string(m, '$.body_bytes_sent') AS BIGINT) AS body_bytes_sent,
       coalesce(json_extract_string(m, '$.http_referer'), '') AS http_referer,
       coalesce(json_extract_string(m, '$.http_user_agent'), '') AS http_user_agent,
       TRY_CAST(json_extract_string(m, '$.request_time') AS DOUBLE) AS request_time,
       '' AS country, '' AS city,
       year(timezone('UTC', ts))::INTEGER AS year, month(timezone('UTC', ts))::INTEGER AS month,
       day(timezone('UTC', ts))::INTEGER AS day, hour(timezone('UTC', ts))::INTEGER AS hour
FROM p WHERE ts IS NOT NULL
