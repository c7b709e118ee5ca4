-- Phases with stored pattern count 1.
SELECT * FROM phases WHERE npatterns = 1
