"""Structured Streaming jobs.

Each job module provides ``start``, which starts a query that writes to an output directory, and ``read``, which
returns the output so far. Restarting with the same directory resumes from the query's checkpoint there, without
losing or duplicating results.

Deduplication has no time limit, and lateness is determined by each message's own ``arrival_seconds``, so results
do not depend on micro-batch boundaries.
"""
