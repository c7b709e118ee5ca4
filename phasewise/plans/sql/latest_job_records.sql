-- Current record per job id with trimmed lower-case user and upper-case state.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY submit_time DESC NULLS LAST, start_time DESC NULLS LAST,
                               end_time DESC NULLS LAST, state DESC NULLS LAST, user_name DESC NULLS LAST,
                               project DESC NULLS LAST, job_name DESC NULLS LAST, nodes DESC NULLS LAST,
                               exit_code DESC NULLS LAST) AS r
  FROM job_records
)
SELECT job_id, lower(trim(user_name)) AS user_name, project, job_name, nodes, submit_time, start_time, end_time,
       upper(state) AS state, exit_code
FROM ranked WHERE r = 1
