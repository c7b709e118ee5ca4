-- Per trace, five equal-width buckets of active phase duration.
WITH vals AS (
  SELECT trace_id, duration AS v FROM phases WHERE npatterns <> 0 AND duration IS NOT NULL AND NOT isnan(duration)
), q AS (
  SELECT trace_id, min(v) AS mn, max(v) AS mx FROM vals GROUP BY trace_id
), c AS (
  SELECT vals.trace_id, CAST(CASE WHEN q.mx = q.mn THEN 0 ELSE least(floor((v - q.mn) / (q.mx - q.mn) * 5), 4) END AS INTEGER) AS bucket,
         count(*) AS cnt
  FROM vals JOIN q USING (trace_id) GROUP BY ALL
), g AS (
  SELECT q.*, CAST(r.range AS INTEGER) AS bucket FROM q CROSS JOIN range(5) AS r WHERE q.mx <> q.mn OR r.range = 0
)
SELECT g.trace_id, g.bucket, g.mn + g.bucket * (g.mx - g.mn) / 5 AS lower,
       CASE WHEN g.mx = g.mn OR g.bucket = 4 THEN g.mx ELSE g.mn + (g.bucket + 1) * (g.mx - g.mn) / 5 END AS upper,
       CAST(coalesce(c.cnt, 0) AS BIGINT) AS n
FROM g LEFT JOIN c ON g.trace_id = c.trace_id AND g.bucket = c.bucket
