WITH l AS (
  SELECT a.file_id, a.line_no, a.line FROM access_lines a JOIN log_files f USING (file_id)
  WHERE f.kind = 'text' AND f.layout = 'combined'
), m AS (
  SELECT file_id, line_no, regexp_extract(line, '^([^ ]+) [^ ]+ [^ ]+ \[([^\]]+)\] "(-|([^ "\\]+) ([^"\\]*(?:\\.[^"\\]*)*) ([^ "\\]+))" ([0-9]+) (-|[0-9]+) "([^"\\]*(?:\\.[^"\\]*)*)" "([^"\\]*(?:\\.[^"\\]*)*)"$', ['h', 't', 'r', 'm', 'tg', 'p', 's', 'b', 'ref', 'ua']) AS g
  FROM l WHERE regexp_full_match(line, '^([^ ]+) [^ ]+ [^ ]+ \[([^\]]+)\] "(-|([^ "\\]+) ([^"\\]*(?:\\.[^"\\]*)*) ([^ "\\]+))" ([0-9]+) (-|[0-9]+) "([^"\\]*(?:\\.[^"\\]*)*)" "([^"\\]*(?:\\.[^"\\]*)*)"$')
), t AS (SELECT *, try_strptime(g.t, '%d/%b/%Y:%H:%M:%S %z') AS ts FROM m)
SELECT file_id, line_no,
       CASE WHEN g.h <> '-' THEN g.h END AS remote_addr,
       ts AS "timestamp",
       CASE WHEN g.r <> '-' THEN g.m END AS method,
       CASE WHEN g.r <> '-' THEN regexp_replace(g.tg, '\\(["\\])', '\1', 'g') END AS target,
       CASE WHEN g.r <> '-' THEN g.p END AS protocol,
       TRY_CAST(g.s AS INTEGER) AS status,
       CASE WHEN g.b <> '-' THEN TRY_CAST(g.b AS BIGINT) END AS body_bytes_sent,
       CASE WHEN g.ref <> '-' THEN regexp_replace(g.ref, '\\(["\\])', '\1', 'g') END AS http_referer,
       CASE WHEN g.ua <> '-' THEN regexp_replace(g.ua, '\\(["\\])', '\1', 'g') END AS http_user_agent,
       NULL::BIGINT AS duration
FROM t WHERE ts IS NOT NULL AND TRY_CAST(g.s AS INTEGER) IS NOT NULL
