"""Structured Streaming jobs.  Each takes a streaming DataFrame (any source:
files, a message queue) and the folders for its sink and checkpoint, and
returns the started query; sinks are written so that a replayed micro-batch
or a restart from the checkpoint neither loses nor duplicates rows."""
