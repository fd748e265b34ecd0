SELECT remote_addr, status, method, path, count(*)::BIGINT AS cnt
FROM access_log WHERE status >= 400
GROUP BY remote_addr, status, method, path
ORDER BY cnt DESC, remote_addr ASC NULLS FIRST, status ASC NULLS FIRST, method ASC NULLS FIRST, path ASC NULLS FIRST
LIMIT 10
