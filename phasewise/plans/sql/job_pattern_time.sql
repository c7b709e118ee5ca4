-- Time per (job token, pattern token) pair of active phases with jobs.
WITH j AS (
  SELECT unnest(jobs) AS job, patterns, duration FROM phases
  WHERE npatterns <> 0 AND njobs <> 0 AND duration IS NOT NULL
), jp AS (
  SELECT job, unnest(patterns) AS pattern, duration FROM j
)
SELECT job, pattern, sum(duration) AS total, count(*) AS phases FROM jp GROUP BY job, pattern
