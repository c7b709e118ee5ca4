-- Each pattern's percentage of single-pattern time.
WITH t AS (
  SELECT patterns[1] AS pattern, sum(duration) AS total FROM phases
  WHERE npatterns = 1 AND duration IS NOT NULL AND patterns[1] IS NOT NULL GROUP BY 1
)
SELECT pattern, total, CASE WHEN sum(total) OVER () = 0 THEN NULL ELSE total * 100.0 / sum(total) OVER () END AS percent FROM t
