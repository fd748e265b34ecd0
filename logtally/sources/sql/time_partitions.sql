SELECT *, year(timezone('UTC', "timestamp"))::INTEGER AS year, month(timezone('UTC', "timestamp"))::INTEGER AS month,
       day(timezone('UTC', "timestamp"))::INTEGER AS day, hour(timezone('UTC', "timestamp"))::INTEGER AS hour
FROM legacy_access_log
