"""Structured Streaming loads: sources read as streams, landed and
transformed per micro-batch with the batch functions, progress kept in a
checkpoint and state in a table store."""
