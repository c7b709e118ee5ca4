-- Active durations at the default ranks 0, 1, 10, ..., 10^7; ranks past the end give no row.
WITH r AS (
  SELECT row_number() OVER (ORDER BY duration) - 1 AS rank, duration AS value
  FROM phases WHERE npatterns <> 0 AND duration IS NOT NULL AND NOT isnan(duration)
)
SELECT rank, value FROM r WHERE rank IN (0, 1, 10, 100, 1000, 10000, 100000, 1000000, 10000000)
