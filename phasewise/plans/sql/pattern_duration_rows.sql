-- One row per pattern token of active phases, with the full duration.
SELECT trace_id, start_time, unnest(patterns) AS pattern, duration FROM phases WHERE npatterns <> 0
