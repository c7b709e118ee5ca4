-- How often one set of access patterns follows another within a trace.
WITH d AS (
  SELECT DISTINCT * FROM phases WHERE npatterns <> 0
), s AS (
  SELECT trace_id, start_time, end_time, list_sort(list_distinct(list_filter(patterns, lambda p: p IS NOT NULL))) AS p FROM d
), t AS (
  SELECT trace_id, start_time, end_time, array_to_string(p, ',') AS p FROM s WHERE len(p) > 0
), n AS (
  SELECT p AS from_patterns, lead(p) OVER (PARTITION BY trace_id ORDER BY start_time, end_time, p) AS to_patterns FROM t
)
SELECT from_patterns, to_patterns, count(*) AS transitions FROM n WHERE to_patterns IS NOT NULL GROUP BY ALL
