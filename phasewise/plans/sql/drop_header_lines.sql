-- Every trace line except headers (first field exactly 'start').
SELECT trace_file, delivered_at, line_no, line FROM trace_lines
WHERE split_part(regexp_replace(line, '\r$', ''), ';', 1) <> 'start'
