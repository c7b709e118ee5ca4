-- Per job: total and percentage of all job time.
WITH t AS (
  SELECT job, sum(duration) AS total FROM (
    SELECT unnest(jobs) AS job, duration FROM phases WHERE njobs <> 0 AND duration IS NOT NULL) AS x
  GROUP BY job
)
SELECT job, total, CASE WHEN sum(total) OVER () = 0 THEN NULL ELSE total * 100.0 / sum(total) OVER () END AS percent FROM t
