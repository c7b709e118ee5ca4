-- Ranges of phases holding patterns 0-3, touching or overlapping ones merged per trace.
WITH q AS (
  SELECT DISTINCT * FROM phases WHERE npatterns >= 4 AND list_has_all(patterns, ['0', '1', '2', '3'])
), s AS (
  SELECT trace_id, least(start_time, end_time) AS s, greatest(start_time, end_time) AS e FROM q
), f AS (
  SELECT *, CASE WHEN s <= max(e) OVER (PARTITION BY trace_id ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                 THEN 0 ELSE 1 END AS opens
  FROM s
), g AS (
  SELECT *, sum(opens) OVER (PARTITION BY trace_id ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp FROM f
)
SELECT trace_id, min(s) AS range_start, max(e) AS range_end, count(*) AS phases FROM g GROUP BY trace_id, grp
