-- Idle time per UTC day, idle phases cut at midnight.
WITH p AS (
  SELECT start_time AS s, end_time AS e,
         unnest(range(CAST(floor(start_time / 86400000) AS BIGINT), CAST(floor((end_time - 1) / 86400000) AS BIGINT) + 1)) AS d
  FROM phases WHERE npatterns = 0 AND end_time > start_time
), o AS (
  SELECT d, least(e, (d + 1) * 86400000) - greatest(s, d * 86400000) AS ms FROM p
)
SELECT CAST(DATE '1970-01-01' + CAST(d AS INTEGER) AS DATE) AS day, CAST(sum(ms) AS BIGINT) AS idle_ms, count(*) AS idle_phases
FROM o GROUP BY d HAVING sum(ms) > 0
