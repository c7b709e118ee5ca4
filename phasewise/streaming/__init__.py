"""Structured Streaming jobs: phases and trace text arriving continuously.

Each job takes a streaming DataFrame (see :mod:`phasewise.streaming.sources`),
an output folder and a checkpoint folder, and returns the started
``StreamingQuery``.  Outputs are exactly-once across restarts: file sinks
keep their own commit log, and ``foreachBatch`` sinks overwrite one folder
per batch id, so a replayed batch rewrites what it wrote before.
"""
