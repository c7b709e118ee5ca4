-- Ten traces with the most active phase time.
WITH t AS (
  SELECT trace_id, sum(duration) AS total FROM phases WHERE npatterns <> 0 AND duration IS NOT NULL GROUP BY trace_id
)
SELECT CAST(row_number() OVER (ORDER BY total DESC, trace_id) AS INTEGER) AS rank, trace_id, total
FROM t ORDER BY total DESC, trace_id LIMIT 10
