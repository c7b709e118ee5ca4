-- Phases with a non-zero stored pattern count.
SELECT * FROM phases WHERE npatterns <> 0
