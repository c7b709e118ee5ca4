-- One row per job token of phases with jobs, with the full duration.
SELECT trace_id, start_time, unnest(jobs) AS job, duration FROM phases WHERE njobs <> 0
