"""Structured Streaming jobs that update tables incrementally.

Each job takes a stream and an output directory, which also holds its checkpoint. Restarting with the same directory
resumes with exactly-once semantics. By default a job processes the available data and stops; pass a trigger interval
as ``every`` (such as '1 minute') to keep it running.
"""
