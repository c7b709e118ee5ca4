-- Sum of the stored durations of active phases.
SELECT CAST(coalesce(sum(duration), 0) AS DOUBLE) AS total_active FROM phases WHERE npatterns <> 0
