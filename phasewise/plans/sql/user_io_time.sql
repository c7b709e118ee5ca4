-- Total phase time per submitting user; jobs without a record go to user null.
WITH totals AS (
  SELECT job, sum(duration) AS total FROM (
    SELECT unnest(jobs) AS job, duration FROM phases WHERE njobs <> 0 AND duration IS NOT NULL) AS x
  GROUP BY job
), latest AS (
  SELECT CAST(job_id AS VARCHAR) AS job, lower(trim(user_name)) AS user_name FROM job_records
  QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY submit_time DESC NULLS LAST, start_time DESC NULLS LAST,
                             end_time DESC NULLS LAST, state DESC NULLS LAST, user_name DESC NULLS LAST) = 1
)
SELECT latest.user_name, count(*) AS jobs, sum(total) AS total
FROM totals LEFT JOIN latest USING (job) GROUP BY latest.user_name
