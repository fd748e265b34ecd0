SELECT remote_addr, "timestamp", method, query_string, path, protocol, status, body_bytes_sent, http_referer,
       http_user_agent, request_time, country, city, year, month, day, hour
FROM access_log WHERE "timestamp" >= TIMESTAMPTZ '2026-02-01 00:00:00+00'
