-- Per trace and UTC hour, the time covered by at least one phase and its fraction of the hour.
WITH s AS (
  SELECT trace_id, least(start_time, end_time) AS s, greatest(start_time, end_time) AS e FROM phases
), f AS (
  SELECT *, CASE WHEN s <= max(e) OVER (PARTITION BY trace_id ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                 THEN 0 ELSE 1 END AS opens
  FROM s
), g AS (
  SELECT *, sum(opens) OVER (PARTITION BY trace_id ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp FROM f
), m AS (
  SELECT trace_id, min(s) AS rs, max(e) AS re FROM g GROUP BY trace_id, grp
), p AS (
  SELECT trace_id, rs, re,
         unnest(range(CAST(floor(rs / 3600000) AS BIGINT), CAST(floor((re - 1) / 3600000) AS BIGINT) + 1)) AS h
  FROM m WHERE re > rs
)
SELECT trace_id, make_timestamp(h * 3600000 * 1000) AS hour,
       CAST(sum(least(re, (h + 1) * 3600000) - greatest(rs, h * 3600000)) AS BIGINT) AS busy_ms,
       sum(least(re, (h + 1) * 3600000) - greatest(rs, h * 3600000)) / 3600000.0 AS busy_ratio
FROM p GROUP BY trace_id, h
