-- Per trace, the five jobs with the most phase time on it.
WITH t AS (
  SELECT trace_id, job, sum(duration) AS total FROM (
    SELECT trace_id, unnest(jobs) AS job, duration FROM phases WHERE njobs <> 0 AND duration IS NOT NULL) AS x
  GROUP BY trace_id, job
), r AS (
  SELECT *, row_number() OVER (PARTITION BY trace_id ORDER BY total DESC, job) AS rank FROM t
)
SELECT trace_id, CAST(rank AS INTEGER) AS rank, job, total FROM r WHERE rank <= 5
