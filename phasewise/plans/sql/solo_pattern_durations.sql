-- Solo phases as (first pattern token, stored duration).
SELECT patterns[1] AS pattern, duration FROM phases WHERE npatterns = 1
