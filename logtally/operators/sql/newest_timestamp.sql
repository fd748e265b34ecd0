SELECT max("timestamp") AS newest FROM access_log
