SELECT remote_addr, "timestamp", method, query_string, path, protocol, status, body_bytes_sent, http_referer,
       http_user_agent, request_time, country, city, year, month, day, hour
FROM access_log
UNION ALL
SELECT remote_addr, "timestamp", method, query_string, path, protocol, CAST(status AS INTEGER), body_bytes_sent,
       http_referer, http_user_agent, request_time, NULL::VARCHAR, NULL::VARCHAR, NULL::INTEGER, NULL::INTEGER,
       NULL::INTEGER, NULL::INTEGER
FROM legacy_access_log
