SELECT DISTINCT zone FROM zones WHERE zone IN (SELECT name FROM pg_timezone_names())
