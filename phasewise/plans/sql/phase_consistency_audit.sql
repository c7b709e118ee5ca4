-- Per trace, rows disagreeing with their bounds or lists, and exact repeats.
WITH c AS (
  SELECT trace_id, count(*) AS rows,
         count(*) FILTER (WHERE duration IS NULL) AS null_duration,
         count(*) FILTER (WHERE duration < 0) AS negative_duration,
         count(*) FILTER (WHERE duration IS NOT NULL AND duration <> CAST(end_time - start_time AS DOUBLE)) AS duration_mismatch,
         count(*) FILTER (WHERE npatterns <> 0 AND npatterns <> coalesce(len(patterns), 0)) AS pattern_count_mismatch,
         count(*) FILTER (WHERE njobs <> 0 AND njobs <> coalesce(len(jobs), 0)) AS job_count_mismatch,
         count(*) FILTER (WHERE ndays <> coalesce(len(days), 0)) AS day_count_mismatch
  FROM phases GROUP BY trace_id
), d AS (
  SELECT trace_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM phases) AS x GROUP BY trace_id
)
SELECT c.*, c.rows - d.distinct_rows AS repeated_rows FROM c JOIN d USING (trace_id)
