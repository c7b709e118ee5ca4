-- Ten patterns with the most overall pattern time.
WITH t AS (
  SELECT pattern, sum(duration) AS total FROM (
    SELECT unnest(patterns) AS pattern, duration FROM phases WHERE npatterns <> 0 AND duration IS NOT NULL) AS x
  GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY total DESC, pattern) AS INTEGER) AS rank, pattern, total
FROM t ORDER BY total DESC, pattern LIMIT 10
