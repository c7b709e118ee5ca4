-- Ten jobs with the most total phase time.
WITH t AS (
  SELECT job, sum(duration) AS total FROM (
    SELECT unnest(jobs) AS job, duration FROM phases WHERE njobs <> 0 AND duration IS NOT NULL) AS x
  GROUP BY job
)
SELECT CAST(row_number() OVER (ORDER BY total DESC, job) AS INTEGER) AS rank, job, total
FROM t ORDER BY total DESC, job LIMIT 10
