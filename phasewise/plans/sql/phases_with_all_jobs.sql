-- Phases listing both jobs 9000001 and 9000002.
SELECT * FROM phases WHERE njobs <> 0 AND list_has_all(jobs, ['9000001', '9000002'])
