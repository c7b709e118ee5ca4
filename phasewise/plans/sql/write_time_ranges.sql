-- start;end;patterns lines of the phases holding patterns 0, 1, 2 and 3.
SELECT CAST(start_time AS VARCHAR) || ';' || CAST(end_time AS VARCHAR) || ';' || array_to_string(patterns, ',') AS text
FROM phases WHERE npatterns >= 4 AND list_has_all(patterns, ['0', '1', '2', '3'])
