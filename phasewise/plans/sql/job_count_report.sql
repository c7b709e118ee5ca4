-- Job-count profile of active phases parsed from trace text.
WITH latest AS (
  SELECT * FROM trace_lines
  QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY trace_file)
), cleaned AS (
  SELECT trace_file, line_no, regexp_replace(line, '\r$', '') AS text FROM latest
), split_lines AS (
  SELECT trace_file, line_no, text, string_split(text, ';') AS f FROM cleaned
  WHERE NOT regexp_full_match(text, ' *')
), checked AS (
  SELECT *, len(f) = 9
        AND regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
        AND regexp_full_match(f[2], '-?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
        AND regexp_full_match(f[3], '-?[0-9]+(\.[0-9]+)?')
        AND regexp_full_match(f[5], '-?[0-9]+') AND TRY_CAST(f[5] AS INTEGER) IS NOT NULL
        AND regexp_full_match(f[7], '-?[0-9]+') AND TRY_CAST(f[7] AS INTEGER) IS NOT NULL
        AND regexp_full_match(f[9], '-?[0-9]+') AND TRY_CAST(f[9] AS INTEGER) IS NOT NULL AS ok
  FROM split_lines WHERE f[1] <> 'start'
), parsed AS (
  SELECT trace_file, line_no,
         CAST(f[1] AS BIGINT) AS start_time, CAST(f[2] AS BIGINT) AS end_time, CAST(f[3] AS DOUBLE) AS duration,
         CASE WHEN CAST(f[5] AS INTEGER) <> 0 THEN list_filter(string_split(f[4], ','), lambda x: x <> '') ELSE [] END AS patterns,
         CAST(f[5] AS INTEGER) AS npatterns,
         CASE WHEN CAST(f[7] AS INTEGER) <> 0 THEN list_filter(string_split(f[6], ','), lambda x: x <> '') ELSE [] END AS jobs,
         CAST(f[7] AS INTEGER) AS njobs,
         CASE WHEN CAST(f[9] AS INTEGER) <> 0 THEN list_filter(string_split(f[8], ','), lambda x: x <> '') ELSE [] END AS days,
         CAST(f[9] AS INTEGER) AS ndays
  FROM checked WHERE ok
), vals AS (
  SELECT * FROM (SELECT CAST(njobs AS DOUBLE) AS v FROM parsed WHERE npatterns <> 0) AS x WHERE v IS NOT NULL AND NOT isnan(v)
), s AS (
  SELECT count(*) AS n, min(v) AS mn, max(v) AS mx, avg(v) AS mean, list(v ORDER BY v) AS sv
  FROM vals 
), q AS (
  SELECT n, mn, mx, mean,
         sv[CAST(floor(n * 0.25) AS BIGINT) + 1] AS q1,
         sv[CAST(floor(n * 0.5) AS BIGINT) + 1] AS median,
         sv[CAST(floor(n * 0.75) AS BIGINT) + 1] AS q3
  FROM s
), c AS (
  SELECT CAST(CASE WHEN q.mx = q.mn THEN 0
              ELSE least(floor((vals.v - q.mn) / (q.mx - q.mn) * 5), 4) END AS INTEGER) AS bucket,
         count(*) AS cnt
  FROM vals JOIN q ON TRUE
  GROUP BY ALL
), g AS (
  SELECT q.*, CAST(r.range AS INTEGER) AS bucket
  FROM q CROSS JOIN range(5) AS r
  WHERE q.mx <> q.mn OR r.range = 0
)
SELECT g.n, g.mn AS min, g.mx AS max, g.mean, g.q1, g.median, g.q3, g.bucket,
       g.mn + g.bucket * (g.mx - g.mn) / 5 AS lower,
       CASE WHEN g.mx = g.mn OR g.bucket = 4 THEN g.mx ELSE g.mn + (g.bucket + 1) * (g.mx - g.mn) / 5 END AS upper,
       CAST(coalesce(c.cnt, 0) AS BIGINT) AS bucket_n
FROM g LEFT JOIN c ON g.bucket = c.bucket
