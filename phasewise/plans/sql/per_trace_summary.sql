-- One summary row per trace.
WITH j AS (
  SELECT trace_id, count(DISTINCT job) AS distinct_jobs FROM (
    SELECT trace_id, unnest(jobs) AS job FROM phases WHERE njobs <> 0) AS x GROUP BY trace_id
)
SELECT p.trace_id, count(*) AS phases,
       count(*) FILTER (WHERE npatterns <> 0) AS active_phases,
       count(*) FILTER (WHERE npatterns = 0) AS idle_phases,
       CAST(coalesce(sum(duration) FILTER (WHERE npatterns <> 0), 0) AS DOUBLE) AS active_time,
       CAST(coalesce(sum(duration) FILTER (WHERE npatterns = 0), 0) AS DOUBLE) AS idle_time,
       min(start_time) AS first_start, max(end_time) AS last_end,
       CAST(coalesce(any_value(j.distinct_jobs), 0) AS BIGINT) AS distinct_jobs
FROM phases AS p LEFT JOIN j USING (trace_id) GROUP BY p.trace_id
