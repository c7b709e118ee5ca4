-- Profile of active phase durations.
WITH vals AS (
  SELECT * FROM (SELECT CAST(duration AS DOUBLE) AS v FROM phases WHERE npatterns <> 0) AS x WHERE v IS NOT NULL AND NOT isnan(v)
), s AS (
  SELECT count(*) AS n, min(v) AS mn, max(v) AS mx, avg(v) AS mean, list(v ORDER BY v) AS sv
  FROM vals 
), q AS (
  SELECT n, mn, mx, mean,
         sv[CAST(floor(n * 0.25) AS BIGINT) + 1] AS q1,
         sv[CAST(floor(n * 0.5) AS BIGINT) + 1] AS median,
         sv[CAST(floor(n * 0.75) AS BIGINT) + 1] AS q3
  FROM s
), c AS (
  SELECT CAST(CASE WHEN q.mx = q.mn THEN 0
              ELSE least(floor((vals.v - q.mn) / (q.mx - q.mn) * 5), 4) END AS INTEGER) AS bucket,
         count(*) AS cnt
  FROM vals JOIN q ON TRUE
  GROUP BY ALL
), g AS (
  SELECT q.*, CAST(r.range AS INTEGER) AS bucket
  FROM q CROSS JOIN range(5) AS r
  WHERE q.mx <> q.mn OR r.range = 0
)
SELECT g.n, g.mn AS min, g.mx AS max, g.mean, g.q1, g.median, g.q3, g.bucket,
       g.mn + g.bucket * (g.mx - g.mn) / 5 AS lower,
       CASE WHEN g.mx = g.mn OR g.bucket = 4 THEN g.mx ELSE g.mn + (g.bucket + 1) * (g.mx - g.mn) / 5 END AS upper,
       CAST(coalesce(c.cnt, 0) AS BIGINT) AS bucket_n
FROM g LEFT JOIN c ON g.bucket = c.bucket
