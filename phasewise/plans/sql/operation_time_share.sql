-- Share of overall pattern time per kind of operation.
WITH t AS (
  SELECT pattern, sum(duration) AS total FROM (
    SELECT unnest(patterns) AS pattern, duration FROM phases WHERE npatterns <> 0 AND duration IS NOT NULL) AS x
  GROUP BY 1
), k AS (
  SELECT a.operation, sum(t.total) AS total FROM t LEFT JOIN access_patterns AS a ON a.pattern_id = t.pattern
  GROUP BY a.operation
)
SELECT operation, total, CASE WHEN sum(total) OVER () = 0 THEN NULL ELSE total * 100.0 / sum(total) OVER () END AS percent FROM k
