-- One row per distinct phase row.
SELECT DISTINCT * FROM phases
