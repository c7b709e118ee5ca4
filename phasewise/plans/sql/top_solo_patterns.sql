-- Ten patterns with the most single-pattern time.
WITH t AS (
  SELECT patterns[1] AS pattern, sum(duration) AS total FROM phases
  WHERE npatterns = 1 AND duration IS NOT NULL AND patterns[1] IS NOT NULL GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY total DESC, pattern) AS INTEGER) AS rank, pattern, total
FROM t ORDER BY total DESC, pattern LIMIT 10
