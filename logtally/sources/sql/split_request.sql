WITH p AS (
  SELECT line_id, json_extract_string(message, '$.request') AS request
  FROM json_lines
  WHERE json_valid(message) AND json_type(message) = 'OBJECT' AND json_type(message, '$.request') = 'VARCHAR'
), s AS (SELECT line_id, request, string_split(request, ' ') AS parts FROM p)
SELECT line_id, request,
       CASE WHEN len(parts) >= 3 THEN parts[1] END AS method,
       CASE WHEN len(parts) >= 3 THEN split_part(parts[2], '?', 1) END AS path,
       CASE WHEN len(parts) >= 3 THEN split_part(parts[2], '?', 2) END AS query_string,
       CASE WHEN len(parts) >= 3 THEN parts[3] END AS protocol
FROM s
