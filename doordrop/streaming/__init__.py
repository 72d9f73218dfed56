"""Streaming jobs that process input tables incrementally.

Each call ingests the data added since the last call with the same ``output_dir``, updates the
stored results, and returns them. Run a job on a schedule, or keep it running with ``--every``.
A backlog is processed in micro-batches of at most ``spark.doordrop.maxBytesPerStep``, each committed separately.
"""
