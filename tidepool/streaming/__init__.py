"""Structured Streaming jobs over topic record frames.

Each job is the batch plan of the same name run incrementally: source
offsets and operator state live in the query's checkpoint, sinks are
exactly-once file sinks, idempotent keyed merges, or per-batch appends that
a rerun of the batch overwrites, so a stop and restart neither loses nor
repeats output.
"""
