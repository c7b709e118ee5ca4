-- Patterns that occur alone in some phase.
SELECT DISTINCT patterns[1] AS pattern FROM phases WHERE npatterns = 1 AND patterns[1] IS NOT NULL
