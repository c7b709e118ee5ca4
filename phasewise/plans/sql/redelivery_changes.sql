-- What each further delivery of a file adds, removes and changes in active time.
WITH cleaned AS (
  SELECT trace_file, delivered_at, regexp_replace(line, '\r$', '') AS text FROM trace_lines
), split_lines AS (
  SELECT trace_file, delivered_at, text, string_split(text, ';') AS f FROM cleaned
), checked AS (
  SELECT *, NOT regexp_full_match(text, ' *') AND f[1] <> 'start' AS counts, len(f) = 9
        AND regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
        AND regexp_full_match(f[2], '-?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
        AND regexp_full_match(f[3], '-?[0-9]+(\.[0-9]+)?')
        AND regexp_full_match(f[5], '-?[0-9]+') AND TRY_CAST(f[5] AS INTEGER) IS NOT NULL
        AND regexp_full_match(f[7], '-?[0-9]+') AND TRY_CAST(f[7] AS INTEGER) IS NOT NULL
        AND regexp_full_match(f[9], '-?[0-9]+') AND TRY_CAST(f[9] AS INTEGER) IS NOT NULL AS ok
  FROM split_lines
), parsed AS (
  SELECT trace_file, delivered_at, CAST(f[1] AS BIGINT) AS s, CAST(f[2] AS BIGINT) AS e, CAST(f[3] AS DOUBLE) AS duration,
         CAST(f[5] AS INTEGER) AS np, CAST(f[7] AS INTEGER) AS nj, CAST(f[9] AS INTEGER) AS nd,
         CASE WHEN CAST(f[5] AS INTEGER) <> 0 THEN list_filter(string_split(f[4], ','), lambda x: x <> '') ELSE [] END AS patterns,
         CASE WHEN CAST(f[7] AS INTEGER) <> 0 THEN list_filter(string_split(f[6], ','), lambda x: x <> '') ELSE [] END AS jobs,
         CASE WHEN CAST(f[9] AS INTEGER) <> 0 THEN list_filter(string_split(f[8], ','), lambda x: x <> '') ELSE [] END AS days
  FROM checked WHERE counts AND ok
), valid AS (
  SELECT trace_file, delivered_at, count(*) AS n, coalesce(sum(duration) FILTER (np <> 0), 0) AS active FROM parsed GROUP BY ALL
), every AS (
  SELECT c.trace_file, c.delivered_at, count(*) FILTER (counts AND NOT ok) AS invalid,
         coalesce(any_value(v.n), 0) AS n, coalesce(any_value(v.active), 0) AS active
  FROM checked c LEFT JOIN valid v USING (trace_file, delivered_at) GROUP BY c.trace_file, c.delivered_at
), pairs AS (
  SELECT *, lag(delivered_at) OVER w AS old_at, lag(n) OVER w AS old_n, lag(active) OVER w AS old_active
  FROM every WINDOW w AS (PARTITION BY trace_file ORDER BY delivered_at)
), copies AS (
  SELECT *, count(*) AS c FROM parsed GROUP BY ALL
), sides AS (
  SELECT p.trace_file, p.delivered_at, s, e, duration, np, nj, nd, patterns, jobs, days, c AS b, 0 AS a
  FROM pairs p JOIN copies c ON c.trace_file = p.trace_file AND c.delivered_at = p.delivered_at
  UNION ALL
  SELECT p.trace_file, p.delivered_at, s, e, duration, np, nj, nd, patterns, jobs, days, 0, c
  FROM pairs p JOIN copies c ON c.trace_file = p.trace_file AND c.delivered_at = p.old_at
), lines AS (
  SELECT trace_file, delivered_at, sum(b) - sum(a) AS d FROM sides
  GROUP BY trace_file, delivered_at, s, e, duration, np, nj, nd, patterns, jobs, days
), diff AS (
  SELECT trace_file, delivered_at, sum(greatest(d, 0)) AS added, sum(greatest(-d, 0)) AS removed FROM lines GROUP BY ALL
)
SELECT p.trace_file, p.delivered_at, old_n AS lines_before, n AS lines_after, invalid AS invalid_after,
       CAST(coalesce(added, 0) AS BIGINT) AS added, CAST(coalesce(removed, 0) AS BIGINT) AS removed,
       active - old_active AS active_time_change
FROM pairs p LEFT JOIN diff USING (trace_file, delivered_at) WHERE old_at IS NOT NULL
