-- Per trace: count of non-null durations, min, max and mean.
SELECT trace_id, count(duration) AS n, min(duration) AS min, max(duration) AS max, avg(duration) AS mean
FROM phases GROUP BY trace_id
