-- Stretches inside each trace's span that no phase covers.
WITH s AS (
  SELECT DISTINCT trace_id, least(start_time, end_time) AS s, greatest(start_time, end_time) AS e FROM phases
), f AS (
  SELECT *, CASE WHEN s <= max(e) OVER (PARTITION BY trace_id ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                 THEN 0 ELSE 1 END AS opens
  FROM s
), g AS (
  SELECT *, sum(opens) OVER (PARTITION BY trace_id ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp FROM f
), m AS (
  SELECT trace_id, min(s) AS rs, max(e) AS re FROM g GROUP BY trace_id, grp
), n AS (
  SELECT trace_id, re AS gap_start, lead(rs) OVER (PARTITION BY trace_id ORDER BY rs) AS gap_end FROM m
)
SELECT trace_id, gap_start, gap_end, gap_end - gap_start AS gap_ms FROM n WHERE gap_end IS NOT NULL AND gap_end > gap_start
