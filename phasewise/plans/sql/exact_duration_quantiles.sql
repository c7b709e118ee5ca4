-- Per trace, active duration at 0-based rank floor(n*p) (n-1 for p = 1).
WITH s AS (
  SELECT trace_id, count(*) AS n, list(duration ORDER BY duration) AS sv
  FROM phases WHERE npatterns <> 0 AND duration IS NOT NULL AND NOT isnan(duration) GROUP BY trace_id
), p AS (
  SELECT unnest([0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99, 1.0]) AS p
)
SELECT trace_id, CAST(p.p AS DOUBLE) AS p, sv[least(CAST(floor(n * CAST(p.p AS DOUBLE)) AS BIGINT), n - 1) + 1] AS value
FROM s CROSS JOIN p
