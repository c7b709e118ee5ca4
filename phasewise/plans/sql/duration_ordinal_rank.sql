-- Active durations numbered 0..n-1 in ascending order.
SELECT row_number() OVER (ORDER BY duration) - 1 AS rank, duration
FROM phases WHERE npatterns <> 0 AND duration IS NOT NULL AND NOT isnan(duration)
