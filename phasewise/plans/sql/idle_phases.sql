-- Phases with stored pattern count 0.
SELECT * FROM phases WHERE npatterns = 0
