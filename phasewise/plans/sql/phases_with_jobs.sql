-- Phases with a non-zero stored job count.
SELECT * FROM phases WHERE njobs <> 0
