-- Per job token: first start, last end, rows listing it, their time and distinct traces.
WITH r AS (
  SELECT trace_id, start_time, end_time, duration, unnest(list_distinct(jobs)) AS job FROM phases WHERE njobs <> 0
)
SELECT job, min(start_time) AS first_start, max(end_time) AS last_end, count(*) AS phases,
       sum(duration) AS total, count(DISTINCT trace_id) AS traces
FROM r GROUP BY job
