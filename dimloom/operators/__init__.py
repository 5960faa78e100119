"""Reusable table operators: keys, keyed merges, ordering, profiling,
duplicates, quality checks and sinks."""
