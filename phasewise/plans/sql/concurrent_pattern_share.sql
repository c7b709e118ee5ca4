-- Each pattern's percentage of pattern time over phases holding several patterns.
WITH t AS (
  SELECT pattern, sum(duration) AS total FROM (
    SELECT unnest(patterns) AS pattern, duration FROM phases WHERE npatterns > 1 AND duration IS NOT NULL) AS x
  GROUP BY 1
)
SELECT pattern, total, CASE WHEN sum(total) OVER () = 0 THEN NULL ELSE total * 100.0 / sum(total) OVER () END AS percent FROM t
