-- Sum of the stored durations of idle phases.
SELECT CAST(coalesce(sum(duration), 0) AS DOUBLE) AS total_idle FROM phases WHERE npatterns = 0
