-- Per UTC hour, the traces busy at some time, at the peak, and on average.
WITH a AS (
  SELECT trace_id, start_time AS s, end_time AS e FROM phases WHERE npatterns <> 0 AND end_time > start_time
), f AS (
  SELECT *, CASE WHEN s <= max(e) OVER (PARTITION BY trace_id ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                 THEN 0 ELSE 1 END AS opens FROM a
), g AS (
  SELECT *, sum(opens) OVER (PARTITION BY trace_id ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp FROM f
), m AS (
  SELECT trace_id, min(s) AS s, max(e) AS e FROM g GROUP BY trace_id, grp
), h AS (
  SELECT trace_id, s, e, unnest(range(CAST(floor(s / 3600000) AS BIGINT), CAST(floor((e - 1) / 3600000) AS BIGINT) + 1)) AS h FROM m
), p AS (
  SELECT trace_id, h, greatest(s, h * 3600000) AS s, least(e, (h + 1) * 3600000) AS e FROM h
), d AS (
  SELECT h, t, sum(change) AS change FROM (
    SELECT h, s AS t, 1 AS change FROM p UNION ALL SELECT h, e, -1 FROM p) AS x GROUP BY h, t
), n AS (
  SELECT h, t, sum(change) OVER (PARTITION BY h ORDER BY t) AS busy FROM d
), peak AS (
  SELECT h, busy, t FROM n QUALIFY row_number() OVER (PARTITION BY h ORDER BY busy DESC, t) = 1
), total AS (
  SELECT h, count(DISTINCT trace_id) AS traces, sum(e - s) / 3600000.0 AS mean FROM p GROUP BY h
)
SELECT make_timestamp(h * 3600000000) AS hour, traces AS busy_traces, CAST(busy AS BIGINT) AS peak_traces,
       t AS peak_at, mean AS mean_traces
FROM total JOIN peak USING (h)
