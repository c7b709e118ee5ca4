-- For each run of a job, the time in which at least one of its phases lasted.
WITH runs AS (
  SELECT DISTINCT job_id, start_time AS run_start, end_time AS run_end FROM job_records WHERE start_time IS NOT NULL
), tokens AS (
  SELECT DISTINCT unnest(jobs) AS job, start_time * 1000 AS s, end_time * 1000 AS e FROM phases WHERE njobs <> 0 AND end_time > start_time
), cut AS (
  SELECT job_id, run_start, run_end, greatest(s, epoch_us(run_start)) AS s, least(e, coalesce(epoch_us(run_end), e)) AS e
  FROM runs JOIN tokens ON job = CAST(job_id AS VARCHAR)
), new AS (
  SELECT job_id, run_start, run_end, e - greatest(s, coalesce(max(e) OVER (
           PARTITION BY job_id, run_start, run_end ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), s)) AS t
  FROM cut WHERE e > s
), total AS (
  SELECT job_id, run_start, run_end, sum(t) AS t FROM new WHERE t > 0 GROUP BY ALL
)
SELECT r.job_id, r.run_start, r.run_end, coalesce(t, 0) / 1e6 AS io_seconds,
       CASE WHEN r.run_end > r.run_start THEN coalesce(t, 0) / (epoch_us(r.run_end) - epoch_us(r.run_start)) END AS io_fraction
FROM runs r LEFT JOIN total t
  ON t.job_id = r.job_id AND t.run_start = r.run_start AND t.run_end IS NOT DISTINCT FROM r.run_end
